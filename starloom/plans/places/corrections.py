"""Reports that audit place corrections and suggest new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import trim_lower
from starloom.operators.cleaning import (
    ENTERED_COLUMN,
    count_entered_values,
    filter_unofficial,
    filter_unresolved,
)
from starloom.operators.graphs import resolve_chains, connected_components
from starloom.operators.joins import coalesce_lookups, join_lookup, semi_join, translate
from starloom.operators.numbering import number_rows
from starloom.operators.profiling import mode_sort_key
from starloom.operators.similarity import one_edit_links, edit_distance_join
from starloom.plans.places.cleaning import get_active_corrections
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import PLACE_COLUMNS, PROVINCE
from starloom.sources.warehouse import Warehouse

MAX_SUGGESTION_DISTANCE = 2
# Shorter values, such as codes, are one edit away from too many unrelated ones.
MIN_LINKED_LENGTH = 5


def typed_places(landing: Landing) -> DataFrame:
    """Count answers (`n_answers`) per non-blank entered place (`typed`) across the home and workplace columns."""
    return count_entered_values(landing.responses, PLACE_COLUMNS).filter(
        F.col(ENTERED_COLUMN) != ""
    )


def count_correction_usage(landing: Landing, corrections: DataFrame) -> DataFrame:
    """Count answers (`n_answers`) per entered place that has a correction, ignoring case and surrounding spaces."""
    correction_keys = corrections.select(trim_lower("originale").alias("originale"))
    return semi_join(
        count_entered_values(landing.responses, PLACE_COLUMNS),
        ENTERED_COLUMN,
        correction_keys,
        "originale",
    )


def fuzzy_match_provinces(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Match each entered place to every official province within two edits and include the edit `distance`."""
    names = provinces.select(F.lower(PROVINCE).alias("name"), PROVINCE)
    matches = edit_distance_join(
        places.select(ENTERED_COLUMN), names.select("name"), MAX_SUGGESTION_DISTANCE
    )
    return join_lookup(matches, names, ["name"]).select(
        F.col("value").alias(ENTERED_COLUMN), PROVINCE, "distance"
    )


def check_corrections(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report corrections that are duplicated, conflicting, unnormalized or unused, or lack an official province."""
    landing = Landing(spark, source_dir)
    corrections = get_active_corrections(Warehouse(spark, warehouse_dir), landing)
    official_provinces = landing.provinces.select(
        PROVINCE, F.lit(True).alias("official")
    ).distinct()
    target = F.col("corretto")
    normalized_key = trim_lower("originale")
    checks = {
        "repeated": F.count("*") > 1,
        "conflict": F.min(target) != F.max(target),
        "undecided": F.count(target) == 0,
        "unofficial_target": F.count(target) > F.count("official"),
        "not_normalized": F.bool_or(F.col("originale") != normalized_key),
    }
    check_results = (
        join_lookup(corrections, official_provinces, {PROVINCE: target}, "left")
        .groupBy(normalized_key.alias(ENTERED_COLUMN))
        .agg(
            F.count("*").alias("n_corrections"),
            *[condition.alias(name) for name, condition in checks.items()]
        )
    )
    usage = count_correction_usage(landing, corrections)
    with_usage = join_lookup(check_results, usage, [ENTERED_COLUMN], "left").withColumn(
        "unused", F.isnull("n_answers")
    )
    problems = F.array_compact(
        F.array(*[F.when(F.col(name), name) for name in (*checks, "unused")])
    )
    return with_usage.select(
        F.col(ENTERED_COLUMN).alias("originale"),
        F.explode(problems).alias("problem"),
        "n_corrections",
    )


def correction_chains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve corrections transitively and report whether each chain reaches a province, a dead end or a cycle."""
    landing = Landing(spark, source_dir)
    corrections = get_active_corrections(Warehouse(spark, warehouse_dir), landing)
    province_lookup = coalesce_lookups(
        landing.provinces.select(trim_lower(PROVINCE), PROVINCE)
    )
    edges = (
        corrections.filter(F.isnotnull("originale"))
        .groupBy(trim_lower("originale").alias("originale"))
        .agg(F.min(trim_lower("corretto")).alias("target"))
    )
    has_next_hop = F.isnull("own_name") & F.isnotnull("target")
    start_nodes = materialize(
        translate(edges, "originale", province_lookup, "own_name").withColumn(
            "onward", has_next_hop
        )
    )
    end_nodes = resolve_chains(
        start_nodes.filter("onward").select("originale", "target")
    )
    chains = join_lookup(
        start_nodes, end_nodes, {"node": "originale"}, "left"
    ).withColumns(
        {
            "end": F.when(F.col("onward"), F.col("end")).otherwise(F.col("originale")),
            "hops": F.when(F.col("onward"), F.col("hops")).otherwise(0).cast("int"),
        }
    )
    with_province = translate(chains, "end", province_lookup, PROVINCE)
    status = (
        F.when(F.isnull("end"), "cycle")
        .when(F.isnull(PROVINCE), "dead_end")
        .otherwise("resolved")
    )
    return join_lookup(
        with_province,
        count_correction_usage(landing, corrections),
        {ENTERED_COLUMN: "originale"},
        "left",
    ).select(
        "originale",
        status.alias("status"),
        PROVINCE,
        "hops",
        F.zeroifnull("n_answers").alias("n_answers"),
    )


def place_correction_suggestions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest the closest official province within two edits for each unresolved place."""
    landing = Landing(spark, source_dir)
    corrections = get_active_corrections(Warehouse(spark, warehouse_dir), landing)
    places = materialize(
        filter_unresolved(typed_places(landing), landing.provinces, corrections)
    )
    by_distance = (
        fuzzy_match_provinces(places, landing.provinces)
        .groupBy(ENTERED_COLUMN, "distance")
        .agg(
            F.min(PROVINCE).alias("suggestion"),
            F.count("*").cast("int").alias("n_nearest"),
        )
    )
    best_matches = by_distance.groupBy(ENTERED_COLUMN).agg(
        F.min(F.struct("distance", "suggestion", "n_nearest")).alias("best")
    )
    return places.join(best_matches, ENTERED_COLUMN, "left").select(
        ENTERED_COLUMN,
        "n_answers",
        "best.suggestion",
        "best.distance",
        F.zeroifnull("best.n_nearest").alias("n_nearest"),
    )


def place_spelling_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster entered places by linking spellings one edit apart, so each cluster can be corrected in bulk."""
    places = number_rows(typed_places(Landing(spark, source_dir)), "node")
    edges = one_edit_links(
        places.filter(F.length(ENTERED_COLUMN) >= MIN_LINKED_LENGTH).select(
            "node", ENTERED_COLUMN
        )
    )
    cluster_members = materialize(
        places.join(connected_components(edges), "node", "left").select(
            ENTERED_COLUMN, "n_answers", F.coalesce("component", "node").alias("family")
        )
    )
    clusters = cluster_members.groupBy("family").agg(
        F.min(mode_sort_key("n_answers", ENTERED_COLUMN))["value"].alias(
            "representative"
        ),
        F.count("*").alias("family_size"),
    )
    return join_lookup(cluster_members, clusters, ["family"]).drop("family")


def find_frequent_invalid_places(
    spark: SparkSession, source_dir: str, one_in: int = 200
) -> DataFrame:
    """Find invalid places that account for at least `1 / one_in` of all invalid answers, to prioritize corrections.

    The counts are exact. With map-side aggregation, little more than the one-off typos is shuffled,
    and unlike an approximate sketch, this needs no final merge in a single task.
    """
    landing = Landing(spark, source_dir)
    invalid_places = materialize(
        filter_unofficial(typed_places(landing), landing.provinces)
    )
    with_total = invalid_places.withColumn(
        "n_invalid", invalid_places.agg(F.sum("n_answers")).scalar()
    )
    return with_total.filter(F.col("n_answers") * one_in >= F.col("n_invalid"))
