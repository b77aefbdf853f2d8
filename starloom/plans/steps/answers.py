"""Steps that apply individual cleaning rules to the questionnaire answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import split_items, split_values
from starloom.functions.text import (
    blank_to_default,
    blank_to_null,
    trim_lower,
    fold_upper,
    format_message,
)
from starloom.operators.cleaning import (
    expand_codes,
    build_official_lookup,
    validate_values,
)
from starloom.operators.joins import translate
from starloom.operators.stacking import unpivot_columns
from starloom.plans.places.cleaning import ERROR_MESSAGE, UNKNOWN_PROVINCE, place_errors
from starloom.plans.questionnaire.star import NOT_GIVEN, OFTEN_BLANK_COLUMNS
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    DISCRIMINATION_KINDS,
    FORM_COLUMNS,
    HOME,
    MULTI_SELECT_COLUMNS,
    PLACE_COLUMNS,
    PROVINCE,
    RESPONSE_ID,
    VIOLENCE_KINDS,
    WORKPLACE,
)


def trim_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the home and workplace columns."""
    return Landing(spark, source_dir).responses.select(
        RESPONSE_ID, *[F.trim(column).alias(column) for column in PLACE_COLUMNS]
    )


def normalize_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each home value to the lowercase and uppercase forms used for label matching."""
    normalized_columns = trim_lower(HOME).alias("lower_case"), fold_upper(HOME).alias(
        "upper_case"
    )
    return Landing(spark, source_dir).responses.select(RESPONSE_ID, *normalized_columns)


def coalesce_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use the workplace as each response's province, falling back to the home and then `UNKNOWN_PROVINCE`."""
    province = F.coalesce(
        blank_to_null(WORKPLACE), blank_to_null(HOME), F.lit(UNKNOWN_PROVINCE)
    )
    return Landing(spark, source_dir).responses.select(
        RESPONSE_ID, province.alias(PROVINCE)
    )


def fill_blank_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim the tenure and rules answers and fill blanks with a default."""
    answers = [
        blank_to_default(column, NOT_GIVEN).alias(column)
        for column in OFTEN_BLANK_COLUMNS
    ]
    return Landing(spark, source_dir).responses.select(RESPONSE_ID, *answers)


def split_discrimination_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each discrimination answer into a JSON array of untrimmed items and count them, preserving nulls."""
    split_answers = Landing(spark, source_dir).responses.withColumn(
        "items", split_values(DISCRIMINATION_KINDS)
    )
    return split_answers.select(
        RESPONSE_ID,
        F.array_size("items").alias("n_items"),
        F.to_json("items").alias("items"),
    )


def explode_raw_answer_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode both multi-select answers into one row per raw item, with 1-based positions.

    An answer with no items yields one row at position 0; `n_pieces` is null for a null answer and 0 for an empty one.
    """
    answers = unpivot_columns(
        Landing(spark, source_dir).responses,
        MULTI_SELECT_COLUMNS,
        "question",
        "answer",
        [RESPONSE_ID],
    )
    split_answers = answers.withColumn("pieces", split_values("answer")).withColumn(
        "n_pieces", F.array_size("pieces")
    )
    exploded_items = split_answers.select(
        RESPONSE_ID,
        "question",
        F.posexplode_outer("pieces").alias("position", "piece"),
        "n_pieces",
    )
    return exploded_items.withColumn("position", F.zeroifnull(F.col("position") + 1))


def explode_violence_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each violence answer into one row per item; an unanswered question yields one row with a null item."""
    responses = Landing(spark, source_dir).responses
    return responses.select(
        RESPONSE_ID, F.explode_outer(split_items(VIOLENCE_KINDS)).alias("item")
    )


def resolve_home_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each home value to its official province name, matching by name first and then by code."""
    landing = Landing(spark, source_dir)
    homes = landing.responses.select(RESPONSE_ID, HOME)
    return translate(
        homes, trim_lower(HOME), build_official_lookup(landing.provinces), PROVINCE
    )


def flag_invalid_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag responses whose home value is neither an official province name nor a province code."""
    return resolve_home_provinces(spark, source_dir).select(
        RESPONSE_ID, HOME, F.isnull(PROVINCE).alias("err")
    )


def build_home_error_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an error message for each response with an invalid home, quoting the raw value."""
    invalid_homes = flag_invalid_homes(spark, source_dir).filter("err")
    return invalid_homes.select(
        RESPONSE_ID, format_message(ERROR_MESSAGE, HOME).alias("messaggio")
    )


def validate_workplaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the distinct workplace values against the official province list."""
    landing = Landing(spark, source_dir)
    return validate_values(landing.responses, [WORKPLACE], landing.provinces).toDF(
        PROVINCE, "err"
    )


def find_workplace_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find invalid workplace values whose correction is missing or unresolved."""
    return place_errors(
        validate_workplaces(spark, source_dir), Landing(spark, source_dir).corrections
    )


def expand_response_province_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand province codes to names and deduplicate the responses."""
    landing = Landing(spark, source_dir)
    return expand_codes(
        landing.responses.select(*FORM_COLUMNS), PLACE_COLUMNS, landing.provinces
    ).distinct()
