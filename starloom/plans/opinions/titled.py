"""Opinion fact tables that keep their source column names, and their data dictionary."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import strict_fact
from starloom.operators.stacking import stack_tables, union_all
from starloom.plans.opinions.marts import OPINIONS_STAR, LAYER, filter_anchor_extract
from starloom.plans.stars import replace_dimensions, require_referential_integrity
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.landing import Landing
from starloom.sources.layout import EXTRACT
from starloom.sources.opinion_extracts import EXTRACTS, get_column_mapping
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, Warehouse


def load_titled_opinions(load: LoadTransaction, landing: Landing) -> None:
    """Rebuild the opinions layer using each extract's column layout, replacing dimension labels with keys."""
    load.empty(LAYER)
    members = replace_dimensions(
        load, (filter_anchor_extract(landing.opinions), OPINIONS_STAR.dimensions)
    )
    facts = strict_fact(landing.opinions, OPINIONS_STAR, members)
    key_by_column = {dim_role.column: dim_role.key for dim_role in OPINIONS_STAR.roles}

    def write_fact(extract: str) -> DataFrame:
        columns = [
            key_by_column.get(name, F.col(name).alias(source_name))
            for name, source_name in get_column_mapping(extract).items()
        ]
        extract_df = facts.filter(F.col(EXTRACT) == extract).select(
            OPINIONS_STAR.row_id, *columns
        )
        return load.replace(
            OPINIONS_STAR.table + extract,
            extract_df,
            [dimension.table for dimension in members],
        ).select(OPINIONS_STAR.keys)

    stored_keys = run_in_parallel(
        load.spark, *[partial(write_fact, extract) for extract in EXTRACTS]
    )
    require_referential_integrity(union_all(stored_keys), OPINIONS_STAR, members)


def build_data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of the given tables: row, null and distinct counts, plus min and max for strings."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = [
        (name, position, column_name, dtype == "string")
        for name, df in tables.items()
        for position, (column_name, dtype) in enumerate(df.dtypes, 1)
    ]
    metadata_df = create_seed_table(
        spark,
        column_metadata,
        "table_name string, position int, column_name string, is_text boolean",
    )
    exploded_tables = {
        name: df.select(F.posexplode(F.array(*map(_cast_to_string, df.columns))))
        for name, df in tables.items()
    }
    position = (F.col("pos") + 1).alias("position")
    value_counts = (
        stack_tables(exploded_tables, "table_name")
        .groupBy("table_name", position, "col")
        .count()
    )
    column_stats = value_counts.groupBy("table_name", "position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.isnull("col"), F.col("count"))).alias("n_null"),
        F.count("col").alias("n_distinct"),
        F.min("col").alias("smallest"),
        F.max("col").alias("largest"),
    )
    string_min_max = {
        name: F.when(F.col("is_text"), F.col(name)) for name in ("smallest", "largest")
    }
    return (
        metadata_df.join(column_stats, ["table_name", "position"], "left")
        .fillna(0)
        .withColumns(string_min_max)
        .drop("is_text")
    )


def opinion_facts_own_labels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each opinion fact table with its source column names and return the data dictionary."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        load_titled_opinions(load, Landing(spark, source_dir))
    table_names = [OPINIONS_STAR.table + extract for extract in EXTRACTS]
    return build_data_dictionary(
        {name.rpartition("/")[2]: warehouse.read(name) for name in table_names}
    )


def _cast_to_string(title: str) -> Column:
    return F.col(f"`{title}`").cast("string")
