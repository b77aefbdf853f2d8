"""Association measures for categorical columns, frequent itemsets and association rules."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup
from starloom.operators.stacking import union_all
from starloom.runtime.scratch import materialize
from starloom.sources.seeds import create_seed_table


def column_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `chi_square` and `cramers_v` per column pair, over the `n_rows` where both are non-null.

    Rows are first aggregated to their distinct combinations. Empty contingency table cells are never
    generated: their combined contribution is the expected total minus the expected counts of the non-empty
    cells. Both statistics are null if either column has only one distinct value.
    """
    pairs = list(combinations(sorted(columns), 2))
    pair_structs = [
        F.struct(F.lit(pair_id).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
        for pair_id, (a, b) in enumerate(pairs)
    ]
    cells = (
        df.groupBy(*columns)
        .count()
        .select(F.inline(F.array(*pair_structs)), "count")
        .dropna()
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("observed"))
    )
    observed = F.col("observed")
    total = F.col("n_rows")
    margins = F.col("margins")
    row_total, column_total = [
        F.sum(observed).over(Window.partitionBy("pair", axis)) for axis in ("a", "b")
    ]
    with_margins = cells.withColumn(
        "n_rows", F.sum(observed).over(Window.partitionBy("pair"))
    ).withColumn("margins", row_total.cast("decimal(19,0)") * column_total)
    expected = margins.cast("double") / total
    expected_in_empty_cells = (
        total.cast("decimal(19,0)") * total - F.sum(margins)
    ).cast("double") / total
    pair_stats = with_margins.groupBy("pair", "n_rows").agg(
        (F.sum((observed - expected) ** 2 / expected) + expected_in_empty_cells).alias(
            "statistic"
        ),
        (F.least(F.count_distinct("a"), F.count_distinct("b")) - 1).alias("freedom"),
    )
    pair_rows = [(pair_id, a, b) for pair_id, (a, b) in enumerate(pairs)]
    pair_names = create_seed_table(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    chi_square = F.when(F.col("freedom") > 0, F.col("statistic"))
    return pair_names.join(pair_stats, "pair", "left").select(
        "column_a",
        "column_b",
        F.zeroifnull(total).alias("n_rows"),
        chi_square.alias("chi_square"),
        F.sqrt(F.try_divide(chi_square, total * F.col("freedom"))).alias("cramers_v"),
    )


def cooccurrences(
    df: DataFrame, left_col: str, right_col: str, weight_col: str
) -> DataFrame:
    """Count co-occurrences between the items of two array columns and compute their `lift`.

    Rows are weighted by `weight_col` and ignored if either array is empty. The output has item columns
    named after the arrays, plus `n_both`, `n_left` and `n_right`.
    """
    baskets = materialize(df.filter((F.size(left_col) > 0) & (F.size(right_col) > 0)))

    def count_items(count_col: str, *array_cols: str) -> DataFrame:
        items = baskets
        for array_col in array_cols:
            items = items.withColumn(array_col, F.explode(array_col))
        return items.groupBy(*array_cols).agg(F.sum(weight_col).alias(count_col))

    pairs = join_lookup(
        count_items("n_both", left_col, right_col),
        count_items("n_left", left_col),
        [left_col],
    )
    pairs = join_lookup(pairs, count_items("n_right", right_col), [right_col])
    expected_count = (
        F.col("n_left").cast("double")
        * F.col("n_right")
        / count_items("n_all").scalar()
    )
    return pairs.withColumn("lift", F.col("n_both") / expected_count)


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find all itemsets (`items`) of any size with a `support` of at least `min_count`.

    `baskets` has two columns: a sorted array of distinct items and a weight. Weights allow a whole table to
    be mined from its distinct baskets, which Spark's FP-growth does not support. Each iteration extends
    every itemset by one item, using only the items that follow it in a basket that contains it.
    """
    baskets = baskets.toDF("tail", "weight")
    item_support = (
        baskets.withColumn("item", F.explode("tail"))
        .groupBy("item")
        .agg(F.sum("weight").alias("support"))
    )
    # The number of frequent items is bounded by the total item count across baskets divided by `min_count`.
    frequent_items = (
        item_support.filter(F.col("support") >= min_count)
        .agg(F.collect_list("item"))
        .scalar()
    )
    suffixes = baskets.withColumns(
        {
            "items": F.slice("tail", 1, 0),
            "tail": F.array_intersect("tail", frequent_items),
        }
    )
    levels = []
    while not levels or not suffixes.filter(F.size("tail") > 0).isEmpty():
        candidates = suffixes.select(
            "*", F.posexplode("tail").alias("position", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
            "weight",
        )
        merged = candidates.groupBy("items", "tail").agg(
            F.sum("weight").alias("weight")
        )
        support = merged.groupBy("items").agg(F.sum("weight").alias("support"))
        suffixes = materialize(
            join_lookup(
                merged, support.filter(F.col("support") >= min_count), ["items"]
            )
        )
        levels.append(suffixes.select("items", "support"))
    return materialize(union_all(levels).distinct())


def association_rules(
    baskets: DataFrame, min_support: Fraction, min_confidence: Fraction
) -> DataFrame:
    """Mine rules from an `antecedent` itemset to one `consequent` item, with `n_both`, `confidence` and `lift`.

    See `frequent_itemsets` for the schema of `baskets`. The thresholds are fractions to avoid rounding errors.
    """
    baskets = materialize(baskets.toDF("items", "weight").filter(F.size("items") > 0))
    total_weight = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = frequent_itemsets(baskets, ceil(total_weight * min_support))
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    rules = exploded.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        F.col("support").alias("n_both"),
    )
    rules = join_lookup(
        rules, itemsets.toDF("items", "n_antecedent"), {"items": "antecedent"}
    )
    rules = join_lookup(
        rules, itemsets.toDF("items", "n_consequent"), {"items": F.array("consequent")}
    )
    n_both = F.col("n_both")
    n_antecedent = F.col("n_antecedent")
    return rules.filter(
        n_both * min_confidence.denominator >= n_antecedent * min_confidence.numerator
    ).select(
        "antecedent",
        "consequent",
        n_both,
        (n_both / n_antecedent).alias("confidence"),
        (n_both / n_antecedent * total_weight / F.col("n_consequent")).alias("lift"),
    )
