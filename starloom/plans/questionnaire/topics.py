"""Cluster free-text answer items into topics to identify candidates for new form options."""

from collections.abc import Collection, Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import words
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import unpivot_columns
from starloom.plans.questionnaire.items import count_item_sets
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import FORM_OPTIONS, MULTI_SELECT_COLUMNS
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import Warehouse

WORDS_PER_LABEL = 3
MAX_STEPS = 500

# Common Italian adverbs and conjunctions missing from Spark's default stop words.
EXTRA_STOP_WORDS = (
    "così",
    "dopo",
    "durante",
    "già",
    "mai",
    "molto",
    "però",
    "poi",
    "sempre",
    "senza",
    "spesso",
)

_LAYER = "models/questionnaire"
ITEM_TOPICS_TABLE = f"{_LAYER}/item_topics"
TOPICS_TABLE = f"{_LAYER}/topics"


def extract_free_text_items(
    responses: DataFrame, options: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return `n_answers` per `question` and lowercased `item`, excluding the question's predefined options."""
    answers = unpivot_columns(
        count_item_sets(responses),
        MULTI_SELECT_COLUMNS,
        "question",
        "items",
        keep=["count"],
    )
    exploded_items = answers.withColumn("item", F.explode("items"))
    form_options = [
        (question, option.lower())
        for question, choices in options.items()
        for option in choices
    ]
    form_options = create_seed_table(
        responses.sparkSession, form_options, "question string, item string"
    )
    free_text_items = join_lookup(
        exploded_items, form_options, ["question", "item"], "left_anti"
    )
    return free_text_items.groupBy("question", "item").agg(
        F.sum("count").alias("n_answers")
    )


def cluster_items(items: DataFrame, n_topics: int) -> DataFrame:
    """Tokenize each item into `words` and assign a `topic` using k-means on TF-IDF vectors.

    Items with no words left after stop word removal get a null topic. Every distinct word is a feature, and
    `n_topics` is capped at the number of items with words. Raises RuntimeError if k-means does not converge.
    """
    stop_words = [*StopWordsRemover.loadDefaultStopWords("italian"), *EXTRA_STOP_WORDS]
    content_words = F.array_except(
        words("item"), F.split(F.lit(" ".join(stop_words)), " ")
    )
    # A fixed seed is not enough to make k-means deterministic; the result also depends on row order.
    sorted_items = items.repartition("item").sortWithinPartitions("item", "question")
    tokenized = materialize(sorted_items.withColumn("words", content_words))
    has_words = F.size("words") > 0
    n_topics = min(n_topics, tokenized.filter(has_words).count())
    if n_topics < 2:
        return tokenized.withColumn("topic", F.when(has_words, 1))
    vocab_size = tokenized.select(F.explode("words")).distinct().count()
    term_counts = (
        CountVectorizer(vocabSize=vocab_size, inputCol="words", outputCol="counts")
        .fit(tokenized)
        .transform(tokenized)
    )
    tfidf = (
        IDF(inputCol="counts", outputCol="weighted")
        .fit(term_counts)
        .transform(term_counts)
    )
    vectors = Normalizer(inputCol="weighted", outputCol="features").transform(tfidf)
    model = KMeans(
        k=n_topics, seed=0, maxIter=MAX_STEPS + 1, weightCol="n_answers"
    ).fit(vectors.filter(has_words))
    if model.summary.numIter > MAX_STEPS:
        raise RuntimeError(f"the topics did not settle in {MAX_STEPS} steps")
    topic = F.when(has_words, F.col("prediction") + 1)
    return model.transform(vectors).select(*tokenized.columns, topic.alias("topic"))


def describe_topics(clustered: DataFrame) -> DataFrame:
    """Return `n_items`, `topic_answers` and a `topic_label` of the most frequent words for each `topic`."""
    assigned = clustered.filter(F.isnotnull("topic"))
    word_counts = (
        assigned.withColumn("word", F.explode("words"))
        .groupBy("topic", "word")
        .agg(F.sum("n_answers").alias("n"))
    )
    ranked = word_counts.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("n"), "word")),
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )
    labels = (
        ranked.filter(F.col("place") <= WORDS_PER_LABEL)
        .groupBy("topic")
        .agg(label.alias("topic_label"))
    )
    topic_sizes = assigned.groupBy("topic").agg(
        F.count("*").alias("n_items"), F.sum("n_answers").alias("topic_answers")
    )
    return labels.join(topic_sizes, "topic")


def free_text_item_topics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    n_topics: int = 20,
    options: Mapping[str, Collection[str]] = FORM_OPTIONS,
) -> DataFrame:
    """Assign each free-text item in the multi-select answers to a topic labelled with its most frequent words."""
    responses = Landing(spark, source_dir).responses
    with Warehouse(spark, warehouse_dir).load() as load:
        clustered = materialize(
            cluster_items(extract_free_text_items(responses, options), n_topics)
        )
        topics = load.replace(TOPICS_TABLE, describe_topics(clustered))
        labelled = join_lookup(
            clustered.drop("words"), topics.drop("n_items"), ["topic"], "left"
        )
        return load.replace(ITEM_TOPICS_TABLE, labelled)
