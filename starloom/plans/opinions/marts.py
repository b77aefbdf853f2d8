"""The opinions star schema: one fact table per extract, all sharing four dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.predicates import all_not_null
from starloom.operators.dimensions import Dimension, build_dimensions
from starloom.operators.facts import (
    StarSchema,
    attach_keys,
    role,
    strict_fact,
    with_labels,
)
from starloom.operators.integrity import ForeignKey, find_orphans
from starloom.operators.stacking import union_all
from starloom.plans.stars import (
    replace_dimensions,
    require_referential_integrity,
    read_dimension_members,
)
from starloom.runtime.scratch import materialize_all
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    DEGREE,
    EXTRACT,
    FREQUENCY,
    INDICATOR,
    SEX,
    STATEMENT,
    STATUS,
    TERRITORY,
    VALUE,
    YEAR,
)
from starloom.sources.opinion_extracts import EXTRACTS
from starloom.sources.warehouse import LoadTransaction, Warehouse

ANCHOR_EXTRACT = "accettabilita_stereotipi"

LAYER = "warehouse/opinions"
FREQUENCIES = Dimension(f"{LAYER}/dim_frequenza", "ids_frequenza", FREQUENCY)
TERRITORIES = Dimension(f"{LAYER}/dim_territorio", "ids_territorio", TERRITORY)
SEXES = Dimension(f"{LAYER}/dim_sesso", "ids_sesso", SEX)
WAVES = Dimension(f"{LAYER}/dim_time", "ids_time", YEAR)

OPINIONS_STAR = StarSchema(
    f"{LAYER}/fact_",
    [role(FREQUENCIES), role(TERRITORIES), role(SEXES), role(WAVES)],
    {name: name for name in (EXTRACT, INDICATOR, STATEMENT, DEGREE, VALUE, STATUS)},
    split_by=EXTRACT,
)


def filter_anchor_extract(opinions: DataFrame) -> DataFrame:
    return opinions.filter(F.col(EXTRACT) == ANCHOR_EXTRACT)


def load_opinions(
    load: LoadTransaction, landing: Landing, conformed: bool = False
) -> DataFrame:
    """Rebuild the opinions layer and return the union of its stored fact tables.

    Dimensions are built from the anchor extract, so rows in other extracts with unmatched labels are dropped.
    With `conformed`, dimensions are built from all extracts. Facts are keyed and written in one pass.
    """
    opinions = landing.opinions
    load.empty(LAYER)
    members = replace_dimensions(
        load,
        (
            opinions if conformed else filter_anchor_extract(opinions),
            OPINIONS_STAR.dimensions,
        ),
    )
    dimension_tables = [dimension.table for dimension in OPINIONS_STAR.dimensions]
    facts = load.replace_each(
        OPINIONS_STAR.table,
        strict_fact(opinions, OPINIONS_STAR, members),
        EXTRACT,
        EXTRACTS,
        dimension_tables,
    )
    require_referential_integrity(facts, OPINIONS_STAR, members)
    return facts


def mart_opinions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one fact table per opinion extract, using four dimensions built from the anchor extract."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        facts = load_opinions(load, Landing(spark, source_dir))
    return with_labels(
        facts,
        OPINIONS_STAR.roles,
        read_dimension_members(warehouse, OPINIONS_STAR.dimensions),
    ).select(
        EXTRACT,
        "ids",
        FREQUENCIES.key,
        FREQUENCY,
        TERRITORIES.key,
        TERRITORY,
        INDICATOR,
        SEXES.key,
        SEX,
        STATEMENT,
        DEGREE,
        WAVES.key,
        YEAR,
        VALUE,
        STATUS,
    )


def load_conformed_opinions_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the mart with dimensions built from all extracts, and count the rows an anchor-only load would drop."""
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        facts = load_opinions(load, landing, conformed=True)
    opinions = landing.opinions
    key_counts = facts.groupBy(EXTRACT, *OPINIONS_STAR.keys).agg(
        F.count("*").alias("fact_rows")
    )
    labelled_counts = with_labels(
        key_counts,
        OPINIONS_STAR.roles,
        read_dimension_members(warehouse, OPINIONS_STAR.dimensions),
    )
    anchor_members = materialize_all(
        build_dimensions((filter_anchor_extract(opinions), OPINIONS_STAR.dimensions))
    )
    anchor_counts = attach_keys(
        labelled_counts.drop(*OPINIONS_STAR.keys),
        OPINIONS_STAR.roles,
        anchor_members,
        "left",
    ).select(
        EXTRACT,
        "fact_rows",
        F.when(all_not_null(*OPINIONS_STAR.keys), F.col("fact_rows")).alias(
            "anchor_rows"
        ),
    )
    counts = union_all(
        [
            opinions.groupBy(EXTRACT).agg(F.count("*").alias("source_rows")),
            anchor_counts,
        ]
    ).fillna(0)
    totals = counts.groupBy(EXTRACT).agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    return totals.withColumn(
        "recovered_rows", F.col("fact_rows") - F.col("anchor_rows")
    )


def find_labels_missing_from_anchor(spark: SparkSession, source_dir: str) -> DataFrame:
    """List labels missing from the anchor extract, with the number of fact rows dropped for each."""
    opinions = Landing(spark, source_dir).opinions
    anchor_df = filter_anchor_extract(opinions)
    label_cols = [dimension.label for dimension in OPINIONS_STAR.dimensions]
    orphans = find_orphans(
        *[ForeignKey(label, opinions, label, anchor_df, label) for label in label_cols]
    )
    return orphans.toDF("dimension", "label", "n_rows")
