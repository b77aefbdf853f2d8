"""Aggregate reports on the responses by place, gender and workplace policy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.answers import parse_yes_no
from starloom.functions.statistics import wilson_interval
from starloom.functions.text import blank_to_default, blank_to_null
from starloom.operators.association import column_associations
from starloom.operators.cleaning import build_correction_lookup
from starloom.operators.joins import translate
from starloom.plans.places.cleaning import (
    get_active_corrections,
    get_province_labels,
    map_provinces_to_regions,
    validate_places,
)
from starloom.plans.questionnaire.mart import stage_responses
from starloom.plans.questionnaire.star import NOT_GIVEN, RESPONSES_STAR
from starloom.plans.stars import read_star
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE_BAND,
    COMPANY_SIZE,
    GENDER,
    HOME,
    PLACE_COLUMNS,
    PROVINCE,
    REGION,
    RULES,
    SAW_DISCRIMINATION,
    SAW_VIOLENCE,
    SINGLE_CHOICE_COLUMNS,
    TRAINING,
    WORKPLACE,
)
from starloom.sources.warehouse import TableReader, Warehouse

PUBLIC_TABLE = "publication/questionnaire/violenza_per_provincia"
MIN_PUBLISHED_CELL = 5


def get_responses_with_provinces(tables: TableReader, landing: Landing) -> DataFrame:
    """Return the fact rows with their home and workplace province labels, null if unknown.

    Reads from the star schema if it is loaded. Otherwise derives only these labels from the source data.
    """
    if tables.has(RESPONSES_STAR.table):
        return read_star(
            tables,
            RESPONSES_STAR,
            only=(*PLACE_COLUMNS, GENDER, AGE_BAND, SAW_DISCRIMINATION, SAW_VIOLENCE),
        )
    corrections = get_active_corrections(tables, landing)
    validated = validate_places(landing.responses, landing.provinces)
    labels = materialize(get_province_labels(validated, corrections).distinct())
    identity_lookup = labels.select(F.col(PROVINCE).alias("key"), PROVINCE)
    place_lookup = materialize(build_correction_lookup(identity_lookup, corrections))
    responses = stage_responses(landing.responses, landing.provinces)
    for column in PLACE_COLUMNS:
        with_province = translate(responses, F.lower(column), place_lookup, PROVINCE)
        responses = with_province.drop(column).withColumnRenamed(PROVINCE, column)
    return responses


def prevalence_by_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the prevalence of experienced or witnessed discrimination and violence by workplace region and gender."""
    landing = Landing(spark, source_dir)
    responses = get_responses_with_provinces(Warehouse(spark, warehouse_dir), landing)
    with_region = translate(
        responses, WORKPLACE, map_provinces_to_regions(landing), REGION
    )
    return with_region.groupBy(REGION, GENDER).agg(
        F.count("*").alias("n_responses"),
        F.avg(parse_yes_no(SAW_DISCRIMINATION).cast("int")).alias(
            "discrimination_share"
        ),
        F.avg(parse_yes_no(SAW_VIOLENCE).cast("int")).alias("violence_share"),
    )


def compute_prevalence_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare reported discrimination by company size, training and rules, with 95% confidence intervals."""
    policy_columns = {
        "company_size": COMPANY_SIZE,
        "training": TRAINING,
        "rules": RULES,
    }
    saw_discrimination = parse_yes_no(SAW_DISCRIMINATION)
    counts = (
        Landing(spark, source_dir)
        .responses.filter(saw_discrimination.isNotNull())
        .groupBy(
            *[
                blank_to_default(column, NOT_GIVEN).alias(name)
                for name, column in policy_columns.items()
            ]
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(saw_discrimination).alias("n_yes"),
        )
    )
    low, high = wilson_interval("n_yes", "n_responses")
    return counts.withColumns(
        {
            "share": F.col("n_yes") / F.col("n_responses"),
            "share_low": low,
            "share_high": high,
        }
    )


def home_work_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an origin-destination matrix of respondents by home and workplace province, with reverse flow counts."""
    responses = get_responses_with_provinces(
        Warehouse(spark, warehouse_dir), Landing(spark, source_dir)
    )
    flows = responses.groupBy(*PLACE_COLUMNS).agg(F.count("*").alias("n_responses"))
    count = F.col("n_responses")
    bidirectional_count = F.sum(count).over(
        Window.partitionBy(F.sort_array(F.array(*PLACE_COLUMNS)))
    )
    return flows.withColumns(
        {
            "share_of_home": count / F.sum(count).over(Window.partitionBy(HOME)),
            "n_reverse": F.when(F.equal_null(HOME, WORKPLACE), count).otherwise(
                bidirectional_count - count
            ),
        }
    )


def compute_answer_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the strength of association between each pair of single-choice questions."""
    responses = Landing(spark, source_dir).responses
    answers = responses.select(
        *[
            blank_to_null(F.lower(column)).alias(column)
            for column in SINGLE_CHOICE_COLUMNS
        ]
    )
    return column_associations(answers, SINGLE_CHOICE_COLUMNS).withColumnRenamed(
        "n_rows", "n_responses"
    )


def public_violence_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish counts of respondents who report violence, suppressing small cells that could identify someone.

    A single suppressed cell could be derived from the total for its province and gender, so the next
    smallest cell is also suppressed (complementary suppression).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    violence_reports = get_responses_with_provinces(
        warehouse, Landing(spark, source_dir)
    ).filter(parse_yes_no(SAW_VIOLENCE))
    cells = violence_reports.groupBy(WORKPLACE, GENDER, AGE_BAND).count()
    is_small_cell = F.col("count") < MIN_PUBLISHED_CELL
    rank_window = Window.partitionBy(WORKPLACE, GENDER).orderBy(
        "count", F.asc_nulls_last(AGE_BAND)
    )
    is_complementary_cell = (F.row_number().over(rank_window) == 2) & F.lag(
        is_small_cell
    ).over(rank_window)
    status = (
        F.when(is_small_cell, "hidden_small")
        .when(is_complementary_cell, "hidden_extra")
        .otherwise("shown")
    )
    published = cells.withColumn("status", status).select(
        WORKPLACE,
        GENDER,
        AGE_BAND,
        "status",
        F.when(F.col("status") == "shown", F.col("count")).alias("n_responses"),
    )
    with warehouse.load() as load:
        return load.replace(PUBLIC_TABLE, published)
