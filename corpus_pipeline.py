"""Pipeline that cleans raw documents and packs them into a training sequence layout.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Null and empty texts pass every filter and take one token each when packed. Duplicate rows of a document
are kept or dropped together, extra columns are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.contamination import ContainmentSearch
from starloom.llm.jobs import read_table, sequence_layout, toxicity_model
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.secrets import SecretScan
from starloom.llm.toxicity import drop_toxic
from starloom.runtime.scratch import allocate_scratch_folder, scope
from starloom.runtime.session import build_session

SECRET_MASK = "<SECRET>"


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop any document scoring 0.5 or more. No-op without toxic labels."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Rows with a null id or no words are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null id are treated as one document."""
    return ContainmentSearch().decontaminate(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, except widely copied examples, and recompute `n_chars` for masked texts. No rows are dropped."""
    n_chars = F.when(F.col("text").contains(SECRET_MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return SecretScan().redact(docs, SECRET_MASK).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, split long documents, and pack the pieces into sequences of at most 4,096 tokens."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = allocate_scratch_folder(spark, name)
        with scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and lay it out in training sequences."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)
