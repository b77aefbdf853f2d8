"""Prevalence and co-occurrence of discrimination and violence types in the multi-select answers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import selected_items
from starloom.functions.text import blank_to_null
from starloom.operators.association import association_rules, cooccurrences
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import unpivot_columns
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    DISCRIMINATION_KINDS,
    GENDER,
    MULTI_SELECT_COLUMNS,
    VIOLENCE_KINDS,
)

MIN_SUPPORT = Fraction(1, 100)
MIN_CONFIDENCE = Fraction(1, 2)


def count_item_sets(responses: DataFrame, *group_columns: str) -> DataFrame:
    """Count responses by both multi-select answers, then split each into a lowercase item array once per group."""
    answer_counts = responses.groupBy(*group_columns, *MULTI_SELECT_COLUMNS).count()
    return answer_counts.withColumns(
        {
            question: selected_items(F.lower(question))
            for question in MULTI_SELECT_COLUMNS
        }
    )


def compute_item_prevalence_by_gender(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Compute the share of responses that select each type of discrimination or violence, by gender."""
    responses = Landing(spark, source_dir).responses.withColumn(
        GENDER, blank_to_null(F.lower(GENDER))
    )
    item_sets = materialize(count_item_sets(responses, GENDER))
    item_counts = (
        unpivot_columns(
            item_sets, MULTI_SELECT_COLUMNS, "question", "items", keep=[GENDER, "count"]
        )
        .withColumn("item", F.explode("items"))
        .groupBy("question", "item", GENDER)
        .agg(F.sum("count").alias("n_responses"))
    )
    gender_totals = item_sets.groupBy(GENDER).agg(F.sum("count").alias("n_gender"))
    with_totals = join_lookup(item_counts, gender_totals, [GENDER], null_safe=[GENDER])
    return with_totals.withColumn("share", F.col("n_responses") / F.col("n_gender"))


def compute_item_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of discrimination and violence types."""
    pairs = cooccurrences(
        count_item_sets(Landing(spark, source_dir).responses),
        *MULTI_SELECT_COLUMNS,
        "count"
    )
    return pairs.toDF(
        "discrimination_item",
        "violence_item",
        "n_both",
        "n_discrimination",
        "n_violence",
        "lift",
    )


def item_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine association rules over the selected items, prefixed `d:` for discrimination and `v:` for violence."""
    items = F.concat(
        _add_prefix(DISCRIMINATION_KINDS, "d:"), _add_prefix(VIOLENCE_KINDS, "v:")
    )
    baskets = count_item_sets(Landing(spark, source_dir).responses).select(
        items, "count"
    )
    rules = association_rules(baskets, MIN_SUPPORT, MIN_CONFIDENCE)
    return rules.withColumn("antecedent", F.array_join("antecedent", ","))


def _add_prefix(items_column: str, prefix: str) -> Column:
    return F.transform(items_column, lambda item: F.concat(F.lit(prefix), item))
