"""Exact edit-distance matching using equi-joins. Distances are measured in code points over the full string."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup


def edit_distance_join(
    values: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return every (`value`, `name`, `distance`) match within `max_distance` between two single-column tables.

    Implements Pass-Join (Li, Deng, Wang and Feng, VLDB 2012). Each name is split into `max_distance` + 1 segments,
    so a matching value must contain one unchanged at a known offset. Only those candidates are compared.
    """
    segments = _pieces(names.toDF("name").distinct(), max_distance + 1)
    probes = join_lookup(
        values.toDF("value"),
        _probe_positions(segments, max_distance),
        {"value_length": F.length("value")},
    )
    join_keys = {
        "length": "length",
        "part": "part",
        "piece": F.substring("value", F.col("start") + 1, F.col("width")),
    }
    candidates = join_lookup(probes, segments.select("name", *join_keys), join_keys)
    distance = F.levenshtein("value", "name", max_distance).alias("distance")
    return (
        candidates.select("value", "name", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _pieces(names: DataFrame, n_segments: int) -> DataFrame:
    """Split each name into `n_segments` nearly equal segments, with their zero-based `start` and `width`."""
    length, part = F.col("length"), F.col("part")
    start, end = [
        F.floor(length * boundary / n_segments).cast("int")
        for boundary in (part, part + 1)
    ]
    exploded = names.select(
        "name",
        F.length("name").alias("length"),
        F.explode(F.lit([*range(n_segments)])).alias("part"),
    )
    segment = F.substring("name", start + 1, end - start)
    return exploded.withColumns(
        {"start": start, "width": end - start, "piece": segment}
    )


def _probe_positions(segments: DataFrame, max_distance: int) -> DataFrame:
    """List the possible start positions of an unchanged name segment for each value length.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    offsets = F.lit([*range(-max_distance, max_distance + 1)])
    part = F.col("part")
    shift = F.col("shift")
    length_diff = F.col("growth")
    return (
        segments.select("length", "part", "start", "width")
        .distinct()
        .withColumn("growth", F.explode(offsets))
        .withColumn("shift", F.explode(offsets))
        .filter(
            (F.abs(shift) <= part) & (F.abs(length_diff - shift) <= max_distance - part)
        )
        .withColumns(
            {
                "value_length": F.col("length") + length_diff,
                "start": F.col("start") + shift,
            }
        )
        .filter(F.col("start") >= 0)
        .drop("growth", "shift")
    )


def one_edit_links(values: DataFrame) -> DataFrame:
    """Return a sparse edge list of IDs with the same connected components as all pairs one edit apart.

    `values` has two columns: (id, distinct text). Two strings differ by a substitution if deleting the same
    position gives the same variant, and by an insertion if one is a deletion variant of the other. Strings
    that share a variant in either way are linked to one representative rather than pairwise.
    """
    text, position = F.col("text"), F.col("position")
    deletion_variant = F.overlay(text, F.lit(""), position, F.lit(1))
    # Hash each variant so that shuffle size is linear rather than quadratic in the string length.
    variant_hash = F.unhex(
        F.md5(F.when(position == 0, text).otherwise(deletion_variant))
    )
    variants = (
        values.toDF("id", "text")
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select("id", position, variant_hash.alias("stub"))
    )
    variant_window = Window.partitionBy("stub").orderBy(position)
    exact_match_id = F.max(F.when(position == 0, F.col("id"))).over(variant_window)
    min_substitution_id = F.min("id").over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        "id", F.coalesce(exact_match_id, min_substitution_id).alias("hub")
    )
    return edges.filter(F.col("id") != F.col("hub"))
