"""Jobs that run each operator over a whole corpus with production settings and report one row per input.

A corpus directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import warc
from starloom.llm.contamination import ContainmentSearch
from starloom.llm.license_notices import BASE_PHRASES
from starloom.llm.licenses import scan_licenses
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.neighbours import PartitionIndex
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.repeats import remove_repeats
from starloom.llm.secrets import BASE_DETECTORS, EXAMPLE, LIVE, SecretScan
from starloom.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from starloom.llm.url_filter import ALLOW, BLOCK, classify_urls
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import allocate_scratch_folder
from starloom.sources.seeds import create_seed_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NEIGHBOURS = 20
QUERY_EVERY = 20
NEIGHBOUR_RECALL = 0.96
TOXICITY_FOLDS = 5
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum instead of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 tokens as possible."""
    return sequence_layout(read_table(spark, corpus_dir, "documents"))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, corpus_dir, "embeddings")
    index = PartitionIndex.build(embeddings_df)
    queries_df = embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return index.search(
        queries_df, NEIGHBOURS, index.probes_for(NEIGHBOUR_RECALL, NEIGHBOURS)
    )


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and list each document's secrets, treating the document as a repository and `source` as its owner."""
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    scanned_df = SecretScan().scan(
        read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    )
    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *[
            F.size(filter_secrets("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ],
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and list the records read back. `archive_dir` defaults to scratch space."""
    records = warc.build_page_records(
        read_table(spark, corpus_dir, "pages"), datetime.now(UTC)
    )
    manifest = warc.write_archives(
        warc.to_chunks(records),
        archive_dir or allocate_scratch_folder(spark, "archives"),
    )
    listing = warc.list_records(warc.read_archives(manifest))
    return listing.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's reputation in the link graph."""
    rules_df = create_seed_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, corpus_dir, "pages"), rules_df)


def repeat_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and hash the remaining text."""
    deduplicated_df = remove_repeats(
        read_table(spark, corpus_dir, "documents"), min_words=20, keep_spacing=False
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().classes(read_table(spark, corpus_dir, "documents"))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and which has the highest containment."""
    docs = read_table(spark, corpus_dir, "documents")
    matches_df = ContainmentSearch().matches(
        docs, read_table(spark, corpus_dir, "benchmark")
    )
    stats_df = matches_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
    )
    report_df = join_lookup(docs.select("doc_id"), stats_df, ["doc_id"], "left").fillna(
        0, ["n_items", "containment"]
    )
    return report_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment", "item_id"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Label each document with the licences it mentions, and locate the three base phrases."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned_df = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda m: m["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def is_held_out() -> Column:
    """Check whether a `doc_id` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % TOXICITY_FOLDS == 0


def toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, corpus_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, corpus_dir, "documents")
    score = toxicity_score(docs, toxicity_model(docs, corpus_dir))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
