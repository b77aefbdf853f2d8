"""Survey weighting, risk and segmentation models for the respondents.

Each model is fitted on the distinct answer patterns, weighted by their counts. This is equivalent to
fitting on individual responses, and after one scan the cost no longer depends on the response count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.answers import parse_yes_no
from starloom.functions.text import trim_lower, null_to_empty
from starloom.operators.joins import coalesce_lookups, join_lookup, translate
from starloom.operators.raking import rake
from starloom.operators.regression import fit_logistic
from starloom.operators.segments import segment_patterns
from starloom.operators.stacking import unpivot_columns
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE,
    AGE_BAND,
    COMPANY_SIZE,
    GENDER,
    HOME,
    ITALY,
    MEN,
    PROVINCE,
    RESPONSE_ID,
    RULES,
    SAW_DISCRIMINATION,
    SEX,
    SINGLE_CHOICE_COLUMNS,
    TENURE,
    TERRITORY,
    TOTAL,
    TRAINING,
    VALUE,
    WOMEN,
    YEAR,
)
from starloom.sources.warehouse import Warehouse

RAKING_ITERATIONS = 20
RISK_FACTORS = (GENDER, AGE_BAND, COMPANY_SIZE, TENURE, TRAINING, RULES)
RISK_PENALTY = 0.0005
N_SEGMENTS = 5

_LAYER = "models/questionnaire"
RISK_COEFFICIENTS_TABLE = f"{_LAYER}/risk_coefficients"
SEGMENT_PATTERNS_TABLE = f"{_LAYER}/segment_patterns"
SEGMENT_PROFILES_TABLE = f"{_LAYER}/segment_profiles"


def normalize_answers(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and lowercase the given columns, replacing nulls with empty strings."""
    return responses.withColumns(
        {column: null_to_empty(trim_lower(column)) for column in columns}
    )


def raking_weights(
    spark: SparkSession, source_dir: str, population_year: int = 2024
) -> DataFrame:
    """Weight the self-selected respondents to match the population by sex, age and home province."""
    landing = Landing(spark, source_dir)
    sex = F.when(F.col(GENDER) == "Donna", WOMEN).when(F.col(GENDER) == "Uomo", MEN)
    province_lookup = coalesce_lookups(
        landing.provinces.select(F.lower(PROVINCE), PROVINCE)
    )
    cells = (
        translate(
            landing.responses, trim_lower(HOME), province_lookup, PROVINCE, "inner"
        )
        .groupBy(sex.alias(SEX), F.col(AGE_BAND).alias(AGE), PROVINCE)
        .agg(F.count("*").alias("n_responses"))
    )
    population = landing.population.filter(
        (F.col(YEAR) == population_year) & (F.col(VALUE) > 0)
    )
    national = F.col(TERRITORY) == ITALY
    all_sexes = F.col(SEX) == TOTAL
    all_ages = F.col(AGE) == TOTAL
    margins = {
        SEX: population.filter(national & all_ages),
        AGE: population.filter(national & all_sexes & ~all_ages),
        PROVINCE: population.filter(all_sexes & all_ages).withColumnRenamed(
            TERRITORY, PROVINCE
        ),
    }
    target_columns = {margin: f"{margin}_target" for margin in margins}
    for margin, totals in margins.items():
        cells = join_lookup(
            cells,
            totals.groupBy(margin).agg(F.max(VALUE).alias(target_columns[margin])),
            [margin],
        )
    return rake(cells, "n_responses", target_columns, RAKING_ITERATIONS)


def workplace_risk_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of reported discrimination on gender, age, company size, tenure, training and rules."""
    label = parse_yes_no(SAW_DISCRIMINATION)
    labelled_responses = Landing(spark, source_dir).responses.filter(label.isNotNull())
    patterns = (
        normalize_answers(labelled_responses, RISK_FACTORS)
        .groupBy(*RISK_FACTORS)
        .agg(F.count("*").alias("n_responses"), F.count_if(label).alias("n_yes"))
    )
    scored, coefficients = fit_logistic(
        patterns, RISK_FACTORS, "n_yes", "n_responses", RISK_PENALTY
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        load.replace(RISK_COEFFICIENTS_TABLE, coefficients)
    return scored


def respondent_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the respondents into five segments with similar answers and store each segment's profile."""
    answers = normalize_answers(
        Landing(spark, source_dir).responses, SINGLE_CHOICE_COLUMNS
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        patterns = materialize(
            answers.groupBy(*SINGLE_CHOICE_COLUMNS).agg(
                F.count("*").alias("n_responses")
            )
        )
        segmented = segment_patterns(
            patterns,
            SINGLE_CHOICE_COLUMNS,
            "n_responses",
            N_SEGMENTS,
            baseline=AGE_BAND,
        )
        assignments = load.replace(SEGMENT_PATTERNS_TABLE, segmented)
        load.replace(SEGMENT_PROFILES_TABLE, _build_segment_profiles(assignments))
    return join_lookup(
        answers, assignments.drop("n_responses"), SINGLE_CHOICE_COLUMNS
    ).select(RESPONSE_ID, "segment", "distance")


def _build_segment_profiles(patterns: DataFrame) -> DataFrame:
    """Compute each segment's size and its answer distribution for each question."""
    answers = unpivot_columns(
        patterns,
        SINGLE_CHOICE_COLUMNS,
        "column_name",
        "answer",
        keep=["segment", "n_responses"],
    )
    counts = answers.groupBy("segment", "column_name", "answer").agg(
        F.sum("n_responses").alias("n_responses")
    )
    segment_size = F.sum("n_responses").over(
        Window.partitionBy("segment", "column_name")
    )
    return counts.withColumns(
        {"segment_size": segment_size, "share": F.col("n_responses") / segment_size}
    )
