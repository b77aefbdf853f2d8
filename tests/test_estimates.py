"""Validate approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F

from starloom.operators.quantiles import approximate_quantiles
from starloom.operators.sampling import stratified_sample
from starloom.plans.crime.quality import approx_distinct_series, approx_report_quantiles
from starloom.plans.questionnaire.quality import audit_sample
from tests.support import to_multiset, query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    exact = query(
        source_dir,
        """SELECT grouping(time_period) = 1, time_period, count(*),
                  count(DISTINCT [territorio, indicatore, tipo_di_delitto, sesso, eta]), count(DISTINCT tipo_di_delitto)
           FROM lt_denunce_delitti GROUP BY ROLLUP (time_period)""",
    )
    estimates = collect_rows(approx_distinct_series(spark, source_dir))
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        row[:3] for row in collect_rows(exact)
    )
    exact_counts = {row[:2]: row[3:] for row in collect_rows(exact)}
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_tolerance(spark, source_dir):
    sql = """SELECT upper(trim(territorio, ' ')), list(osservazione ORDER BY osservazione)
             FROM lt_denunce_delitti WHERE osservazione IS NOT NULL GROUP BY ALL"""
    values_by_territory = dict(collect_rows(query(source_dir, sql)))
    estimates = collect_rows(approx_report_quantiles(spark, source_dir))
    assert len(estimates) == len(values_by_territory)
    for territory, count, min_value, *quantiles, max_value in estimates:
        values = values_by_territory[territory]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.005) * count
            assert bisect_right(values, quantile) >= (probability - 0.005) * count


def test_downsampled_quantiles_meet_error_bound_with_skew_and_values_beyond_double_precision(
    spark,
):
    value = F.when(F.col("id") % 3 == 0, 2**62 + 1).otherwise(F.xxhash64("id"))
    df = spark.range(200_000).select(F.lit("all").alias("group"), value.alias("value"))
    probabilities = {
        f"p{percent}": percent / 100 for percent in (1, 25, 49, 60, 90, 99)
    }
    ((_, count, min_value, *quantiles, max_value),) = collect_rows(
        approximate_quantiles(df, ["group"], "value", probabilities, 200)
    )
    values = sorted(row[1] for row in collect_rows(df))
    assert (count, min_value, max_value) == (
        len(values),
        values[0],
        values[-1],
    ) and set(quantiles) <= set(values)
    for probability, quantile in zip(probabilities.values(), quantiles):
        assert (
            bisect_left(values, quantile)
            <= probability * count
            < bisect_right(values, quantile) + count / 200
        )


def test_audit_sample_has_exact_stratum_sizes_and_preserves_rows(spark, source_dir):
    columns = (
        "id_riga, genere, fascia_eta, provincia_domicilio, provincia_ultimo_lavoro"
    )
    responses = set(
        collect_rows(query(source_dir, f"SELECT {columns} FROM lt_sondaggio"))
    )
    stratum_sizes = Counter(row[1:3] for row in responses)
    sample = collect_rows(audit_sample(spark, source_dir))
    assert Counter(row[1:3] for row in sample) == {
        stratum: ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:5] for row in sample} & responses) == len(sample)
    assert all(row[5] == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row[6] for row in sample) == pytest.approx(len(responses))


def test_stratified_sample_selects_smallest_hashes_regardless_of_partitioning(spark):
    stratum = F.when(F.col("id") < 200_000, None).otherwise(
        F.floor(F.sqrt(F.col("id") - 200_000))
    )
    df = spark.range(215_000).withColumn("stratum", stratum)
    hashes_by_stratum: dict = {}
    for row_id, group, hash_value in collect_rows(
        df.select("*", F.xxhash64(F.lit(0), "id"))
    ):
        hashes_by_stratum.setdefault(group, []).append((hash_value % 2**64, row_id))
    expected = sorted(
        row_id
        for group in hashes_by_stratum.values()
        for _, row_id in sorted(group)[: ceil(len(group) / 100)]
    )
    for input_df in (df, df.repartition(5).sortWithinPartitions(F.desc("id"))):
        assert (
            sorted(
                row[0]
                for row in collect_rows(
                    stratified_sample(input_df, ["stratum"], "id", 100)
                )
            )
            == expected
        )
    decile_counts = Counter(row_id // 20_000 for row_id in expected if row_id < 200_000)
    assert all(150 < count < 250 for count in decile_counts.values())
