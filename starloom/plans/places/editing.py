"""Add, replace and withdraw the corrections stored in the warehouse.

An edit has the columns `action`, `originale` (the key) and `corretto`. `add` inserts a row alongside any existing rows
for the key, `replace` overwrites them, and `withdraw` deletes them. Keys are compared with exact, null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.cleaning import expand_codes
from starloom.operators.facts import role, with_labels
from starloom.operators.integrity import require_no_violations
from starloom.operators.joins import join_lookup, semi_join
from starloom.operators.stacking import stack_tables
from starloom.plans.places.cleaning import (
    MANUAL_CORRECTIONS_TABLE,
    PROVINCES,
    get_active_corrections,
    report_unapplied_corrections,
)
from starloom.plans.questionnaire.mart import load_questionnaire
from starloom.plans.questionnaire.star import RESPONSES_STAR, ROLES
from starloom.plans.stars import read_dimension_members
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import CORRECTIONS, PLACE_COLUMNS, PROVINCE, RESPONSE_ID
from starloom.sources.warehouse import TableReader, Warehouse

ADD = "add"
REPLACE = "replace"
WITHDRAW = "withdraw"
KEEP = "keep"
EDITS_SCHEMA = StructType([StructField("action", StringType()), *CORRECTIONS.schema])

_CORRECTION_KEY = ["originale"]


def edit_corrections(
    warehouse: Warehouse, landing: Landing, edits: DataFrame
) -> DataFrame:
    """Apply a batch of edits atomically and return the active corrections, without loading any mart.

    The corrections table is initialized from the landing data. A batch with an unknown action or with
    conflicting edits for the same key is rejected. Applying a batch is idempotent.
    """
    with warehouse.load() as load:
        edits = materialize(edits.select(EDITS_SCHEMA.names).distinct())
        require_no_violations(
            edits.filter(
                F.isnull("action") | ~F.col("action").isin(ADD, REPLACE, WITHDRAW)
            ),
            "unknown action",
        )
        require_no_violations(
            edits.groupBy(_CORRECTION_KEY).count().filter("count > 1"),
            "a value has several edits",
        )
        current = load.create_if_absent(MANUAL_CORRECTIONS_TABLE, landing.corrections)
        keys_to_delete = edits.filter(F.col("action") != ADD).select(_CORRECTION_KEY)
        remaining = join_lookup(
            current,
            keys_to_delete,
            _CORRECTION_KEY,
            "left_anti",
            null_safe=_CORRECTION_KEY,
        )
        updated = remaining.union(
            edits.filter(F.col("action") != WITHDRAW)
            .select(current.columns)
            .subtract(remaining)
        )
        if not updated.exceptAll(current).union(current.exceptAll(updated)).isEmpty():
            current = load.replace(MANUAL_CORRECTIONS_TABLE, updated)
        report_unapplied_corrections(load, landing)
        return current


def edit_and_reload(
    warehouse: Warehouse, landing: Landing, edits: DataFrame
) -> DataFrame:
    """Apply the edits, reload the questionnaire and summarize each correction key stored before or after the edits.

    The result has the columns `originale`, `action` (`keep` if unedited), `n_before` (previous row count), `corretto`
    (minimum target), `n_places` (case-insensitive matches in the fact table) and `provincia` (their current province).
    """
    before = get_active_corrections(warehouse, landing)
    after = edit_corrections(warehouse, landing, edits)
    with warehouse.load() as load:
        load_questionnaire(load, landing)
    sources = {
        "before": before.select(_CORRECTION_KEY),
        "after": after,
        "edit": edits.select(*_CORRECTION_KEY, "action"),
    }
    summary = (
        stack_tables(sources, "side")
        .groupBy(_CORRECTION_KEY)
        .agg(
            F.coalesce(F.max("action"), F.lit(KEEP)).alias("action"),
            F.count_if(F.col("side") == "before").alias("n_before"),
            F.min("corretto").alias("corretto"),
            F.bool_or(F.col("side") != "edit").alias("stored"),
        )
    )
    usage = _count_place_usage(
        warehouse,
        landing,
        before.union(after).select(F.lower("originale").alias("place")),
    )
    with_usage = join_lookup(
        summary.filter("stored").drop("stored"),
        usage,
        {"place": F.lower("originale")},
        "left",
    )
    return with_usage.fillna(0, "n_places")


def _count_place_usage(
    tables: TableReader, landing: Landing, places: DataFrame
) -> DataFrame:
    """Count fact table references (`n_places`) by staged lowercase `place` and province, for the given places."""
    staged = expand_codes(
        landing.responses.select(RESPONSE_ID, *PLACE_COLUMNS),
        PLACE_COLUMNS,
        landing.provinces,
    )
    entered_places = staged.select(
        RESPONSE_ID,
        F.posexplode(F.array(*map(F.lower, PLACE_COLUMNS))).alias("role", "place"),
    )
    fact = tables.read(RESPONSES_STAR.table)
    province_keys = fact.select(
        RESPONSE_ID,
        F.array(*[ROLES[column].key for column in PLACE_COLUMNS]).alias("keys"),
    )
    with_keys = semi_join(entered_places, "place", places, "place").join(
        province_keys, RESPONSE_ID
    )
    counts = with_keys.groupBy("place", F.get("keys", "role").alias(PROVINCES.key)).agg(
        F.count("*").alias("n_places")
    )
    labelled = with_labels(
        counts, [role(PROVINCES)], read_dimension_members(tables, [PROVINCES])
    )
    return labelled.select("place", "n_places", PROVINCE)
