"""Data quality checks on the responses, before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import parse_submission_time
from starloom.operators.bursts import detect_bursts
from starloom.operators.dimensions import build_dimensions
from starloom.operators.facts import attach_keys
from starloom.operators.profiling import profile_columns
from starloom.operators.sampling import stratified_sample
from starloom.plans.places.cleaning import (
    get_active_corrections,
    build_place_lookup,
    build_province_members,
    validate_places,
)
from starloom.plans.questionnaire.mart import stage_responses
from starloom.plans.questionnaire.star import ANSWER_DIMENSIONS, RESPONSES_STAR
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize_all
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE_BAND,
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    GENDER,
    PLACE_COLUMNS,
    RESPONSE_ID,
    SUBMITTED_AT,
)
from starloom.sources.warehouse import Warehouse


def profile_form_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the form's columns: missing, blank, padded, distinct and most frequent values."""
    return profile_columns(Landing(spark, source_dir).responses, FORM_COLUMNS)


def double_submissions(
    spark: SparkSession, source_dir: str, gap_seconds: int = 60
) -> DataFrame:
    """Find identical answers resubmitted within `gap_seconds`, which exact deduplication misses."""
    submissions = Landing(spark, source_dir).responses.withColumn(
        SUBMITTED_AT, parse_submission_time(SUBMITTED_AT)
    )
    bursts = detect_bursts(
        submissions, ANSWER_COLUMNS, SUBMITTED_AT, RESPONSE_ID, gap_seconds
    )
    return bursts.filter(F.col("start") < F.col("end")).toDF(
        "first_id", "n_responses", "first_sent", "last_sent"
    )


def audit_sample(spark: SparkSession, source_dir: str, one_in: int = 100) -> DataFrame:
    """Draw a deterministic sample (1% by default), stratified by gender and age band, to review the cleaning manually."""
    responses = Landing(spark, source_dir).responses.select(
        RESPONSE_ID, GENDER, AGE_BAND, *PLACE_COLUMNS
    )
    return stratified_sample(responses, [GENDER, AGE_BAND], RESPONSE_ID, one_in)


def compute_unknown_member_rates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how often each fact foreign key resolves to the unknown member, overall and for non-blank answers."""
    landing = Landing(spark, source_dir)
    responses = landing.responses
    corrections = get_active_corrections(Warehouse(spark, warehouse_dir), landing)
    validated = validate_places(responses, landing.provinces)
    members, place_lookup = run_in_parallel(
        spark,
        lambda: materialize_all(
            build_dimensions((responses, ANSWER_DIMENSIONS.values()))
        ),
        lambda: build_place_lookup(
            materialize_all(build_province_members(validated, corrections)), corrections
        ),
    )
    with_keys = attach_keys(
        stage_responses(responses, landing.provinces),
        RESPONSES_STAR.roles,
        members,
        "left",
        place_lookup,
    )
    role_metrics = [
        F.struct(
            F.lit(role.column).alias("column_name"),
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull(role.key)).alias("n_unknown"),
            F.count_if(F.isnull(role.key) & (F.trim(role.column) != "")).alias(
                "n_unknown_answered"
            ),
        )
        for role in RESPONSES_STAR.roles
    ]
    counts = with_keys.agg(F.array(*role_metrics).alias("tallies")).select(
        F.inline("tallies")
    )
    return counts.withColumn("unknown_share", F.try_divide("n_unknown", "fact_rows"))
