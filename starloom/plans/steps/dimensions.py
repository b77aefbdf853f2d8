"""Steps that preview individual dimensions and surrogate keys without writing to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dimensions import build_dimension
from starloom.operators.numbering import number_rows
from starloom.plans.convictions import marts as convictions
from starloom.plans.crime import mart as crime
from starloom.plans.places.cleaning import PROVINCES, build_province_members
from starloom.plans.questionnaire.star import ANSWER_DIMENSIONS
from starloom.plans.steps.answers import validate_workplaces
from starloom.sources.landing import Landing
from starloom.sources.layout import EXTRACT, GENDER, STATEMENT, TENURE, VIOLENCE_KINDS


def assign_statement_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct opinion statements, ordered by extract and statement text."""
    statements = (
        Landing(spark, source_dir).opinions.select(EXTRACT, STATEMENT).distinct()
    )
    return number_rows(
        statements, "ids_voce", order_by=statements.columns, aggregated=True
    )


def assign_opinion_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive, deterministic row IDs within each opinion extract."""
    opinions = Landing(spark, source_dir).opinions
    return number_rows(
        opinions, "ids", order_by=opinions.drop(EXTRACT).columns, within=[EXTRACT]
    )


def preview_reported_offence_dimension(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Preview the reported offence dimension, which contains every raw label, including null."""
    return build_dimension(crime.OFFENCES, Landing(spark, source_dir).crime_reports)


def preview_area_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the macro-area dimension, filtered from the mixed-level territories in the calls extract."""
    return build_dimension(convictions.MACRO_AREAS, Landing(spark, source_dir).calls)


def preview_conviction_year_dimension(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Preview the year dimension shared by convictions and calls."""
    landing = Landing(spark, source_dir)
    return build_dimension(convictions.YEARS, landing.convictions, landing.calls)


def preview_gender_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the gender dimension, including the placeholder member for missing answers."""
    return build_dimension(
        ANSWER_DIMENSIONS[GENDER], Landing(spark, source_dir).responses
    )


def preview_tenure_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the tenure dimension, where blank and null answers map to a single default member."""
    return build_dimension(
        ANSWER_DIMENSIONS[TENURE], Landing(spark, source_dir).responses
    )


def preview_violence_kind_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the dimension built from the individual items of the multi-select violence answers."""
    return build_dimension(
        ANSWER_DIMENSIONS[VIOLENCE_KINDS], Landing(spark, source_dir).responses
    )


def preview_workplace_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the province dimension built only from valid or corrected workplace values."""
    corrections = Landing(spark, source_dir).corrections
    return build_province_members(validate_workplaces(spark, source_dir), corrections)[
        PROVINCES
    ]
