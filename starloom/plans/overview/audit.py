"""Key integrity audit of the published warehouse in its current state, including any post-load changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import UNKNOWN_KEY
from starloom.operators.facts import role
from starloom.operators.integrity import ForeignKey, key_usage, star_foreign_keys
from starloom.operators.stacking import stack_tables
from starloom.plans.convictions.marts import ALL_TERRITORIES, BY_AGE_AND_REGION
from starloom.plans.helpline.marts import PROVINCE_REGIONS_TABLE, REGIONS
from starloom.plans.overview.refresh import MARTS, refresh_warehouse
from starloom.plans.places.cleaning import PROVINCES, REGION_LINK_TABLE
from starloom.plans.questionnaire.mart import BRIDGE_TABLE, get_bridge_foreign_keys
from starloom.plans.stars import resolve_fact_members
from starloom.sources.landing import Landing
from starloom.sources.warehouse import TableReader, Warehouse
from starloom.streaming.helpline import LIVE_CALLS, LIVE_VICTIMS


def get_published_foreign_keys(reader: TableReader) -> dict[str, list[ForeignKey]]:
    """Return the foreign keys of each published fact, link and bridge table, plus keys of unreferenced dimensions.

    Raises LookupError if a table with recorded dependencies is not declared here, so none can go unaudited.
    """
    roles_by_table = {
        fact_table: mart.star.roles
        for mart in MARTS
        for fact_table in mart.facts(reader)
    }
    roles_by_table |= {
        star.table: star.roles
        for star in (ALL_TERRITORIES, BY_AGE_AND_REGION, LIVE_CALLS, LIVE_VICTIMS)
    }
    roles_by_table |= {
        PROVINCE_REGIONS_TABLE: [role(REGIONS)],
        REGION_LINK_TABLE: [role(PROVINCES), role(REGIONS)],
    }
    foreign_keys = (
        {BRIDGE_TABLE: get_bridge_foreign_keys(reader)}
        if reader.has(BRIDGE_TABLE)
        else {}
    )
    parent_tables = set()
    for name in filter(reader.has, roles_by_table):
        members = resolve_fact_members(
            reader, name, {dim_role.dimension for dim_role in roles_by_table[name]}
        )
        foreign_keys[name] = star_foreign_keys(
            reader.read(name), roles_by_table[name], members
        )
        parent_tables |= {dimension.table for dimension in members}
    if undeclared_tables := {
        dependent for name in reader.names() for dependent in reader.built_on(name)
    } - set(foreign_keys):
        raise LookupError(
            f"the keys of {', '.join(sorted(undeclared_tables))} are not declared to the audit"
        )
    for name in reader.names():
        if "/dim_" in name and name not in parent_tables and not reader.built_on(name):
            members = reader.read(name)
            key = members.columns[0]
            foreign_keys.setdefault(name, []).append(
                ForeignKey(f"own {key}", members.limit(0), key, members, key)
            )
    return foreign_keys


def audit_keys(reader: TableReader) -> DataFrame:
    """Count members, unused and duplicate keys, and placeholder and orphan rows per `table_name` and `key_column`."""
    usage_by_table = {
        name: key_usage(*foreign_keys)
        for name, foreign_keys in get_published_foreign_keys(reader).items()
    }
    child_count = F.col("child_rows")
    parent_count = F.col("parent_rows")
    return (
        stack_tables(usage_by_table, "table_name")
        .groupBy("table_name", F.col("relation").alias("key_column"))
        .agg(
            F.sum(parent_count).alias("n_members"),
            F.count_if(child_count == 0).alias("n_unused_members"),
            F.count_if(parent_count > 1).alias("n_repeated_keys"),
            F.sum(child_count).alias("fact_rows"),
            F.sum(
                F.when(F.col("value") == UNKNOWN_KEY, child_count).otherwise(0)
            ).alias("n_placeholder_rows"),
            F.sum(F.when(parent_count == 0, child_count).otherwise(0)).alias(
                "n_orphan_rows"
            ),
        )
    )


def warehouse_key_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit all published unique and foreign keys, building the marts first if no dimension tables exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not any("/dim_" in name for name in warehouse.names()):
        refresh_warehouse(warehouse, Landing(spark, source_dir))
    return audit_keys(warehouse)
