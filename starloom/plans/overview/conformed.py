"""Compare the statistical tables on their conformed dimensions: territory and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.functions.text import blank_to_null
from starloom.operators.cells import current_cells
from starloom.operators.dimensions import UNKNOWN_KEY
from starloom.operators.joins import semi_join
from starloom.operators.numbering import number_rows
from starloom.operators.stacking import union_all
from starloom.plans.landing.inventory import count_statistical_labels
from starloom.plans.questionnaire.star import PLACEHOLDER
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    AGE,
    IMPORTED_AT,
    REGION,
    SEX,
    TERRITORY,
    TOTAL,
    VALUE,
    YEAR,
)
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import Warehouse

CONFORMED_TERRITORIES_TABLE = "transformation/shared/dim_territorio"


def build_conformed_territory_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one territory dimension for all statistical tables, ignoring case and leading or trailing spaces.

    Null and blank labels map to the placeholder member, which is always included.
    """
    label_counts = count_statistical_labels(Landing(spark, source_dir), TERRITORY)
    members = (
        label_counts.unionByName(
            create_seed_table(
                spark, [(None, None, 0)], label_counts.schema.toNullable()
            )
        )
        .groupBy(blank_to_null(F.upper(TERRITORY)).alias(TERRITORY))
        .agg(
            F.size(F.collect_set("table_name")).alias("n_tables"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        keyed_members = number_rows(
            members, "ids_territorio", order_by=[TERRITORY], aggregated=True
        )
        surrogate_key = F.when(F.isnull(TERRITORY), UNKNOWN_KEY).otherwise(
            F.col("ids_territorio")
        )
        return load.replace(
            CONFORMED_TERRITORIES_TABLE,
            keyed_members.withColumn("ids_territorio", surrogate_key).fillna(
                {TERRITORY: PLACEHOLDER}
            ),
        )


def drill_across_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare total calls, victims' calls, crime reports and convictions by region and year."""
    landing = Landing(spark, source_dir)
    tables = {
        "chiamate": landing.calls,
        "vittime": landing.victims,
        "denunce": landing.crime_reports.filter(F.col(AGE) == TOTAL),
        "condanne": landing.convictions,
    }
    regional_counts = union_all(
        _get_regional_totals(df, landing.territories).toDF(REGION, YEAR, name)
        for name, df in tables.items()
    )
    totals = regional_counts.groupBy(REGION, YEAR).agg(
        *[F.sum(name).alias(name) for name in tables]
    )
    return totals.withColumn(
        "condanne_per_denuncia", F.try_divide("condanne", "denunce")
    )


def _get_regional_totals(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Return (region, year, value) rows for both sexes combined, deduplicated on all label columns."""
    label_cols = [name for name in df.columns if name not in (VALUE, IMPORTED_AT)]
    regional_df = semi_join(
        df.filter((F.col(SEX) == TOTAL) & all_not_null(*label_cols)),
        TERRITORY,
        territories,
        REGION,
    )
    if IMPORTED_AT in df.columns:
        deduplicated_df = current_cells(regional_df, label_cols, VALUE, IMPORTED_AT)
    else:
        deduplicated_df = regional_df.groupBy(*label_cols).agg(
            F.max(VALUE).alias(VALUE)
        )
    return deduplicated_df.select(TERRITORY, YEAR, VALUE)
