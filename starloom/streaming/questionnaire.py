"""Streaming jobs that process responses while the questionnaire is open.

No watermarks are used, because a response imported a month after submission must still be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.answers import parse_yes_no, parse_submission_time
from starloom.functions.times import epoch_micros
from starloom.operators.cleaning import (
    ENTERED_COLUMN,
    expand_codes,
    normalize_entered_values,
    filter_unofficial,
)
from starloom.operators.grouping import find_new_rows
from starloom.operators.joins import join_lookup
from starloom.operators.stacking import union_all
from starloom.plans.places.cleaning import get_active_corrections
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import (
    FORM_COLUMNS,
    IMPORTED_AT,
    PLACE_COLUMNS,
    PROVINCE,
    RESPONSES,
    SAW_VIOLENCE,
    SUBMITTED_AT,
)
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.runner import DEFAULT_BATCH_BYTES, load_stream

STAGED = "live/questionnaire/tt_sondaggio"
PLACE_ERRORS = "live/questionnaire/et_provincia"
RESOLVED_PLACES = "live/questionnaire/tt_provincia_corretta"
NUM_PLACE_BUCKETS = 32
DAILY_COUNTS = "live/questionnaire/invii_giornalieri"
LATE_AFTER_HOURS = 168


def stream_questionnaire_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stage incoming responses with province codes expanded, dropping duplicates however late they arrive.

    Responses are deduplicated against the staging table. The stream is stateless because streaming state
    would pin every micro-batch, regardless of size, to the partition count of the first one.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    responses = expand_codes(
        landing.stream(RESPONSES, batch_bytes), PLACE_COLUMNS, landing.provinces
    )

    def write_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        txn.append(
            STAGED,
            find_new_rows(batch_df, txn.read(STAGED) if txn.has(STAGED) else None),
        )

    load_stream(
        warehouse, "questionnaire_staging", responses.select(*FORM_COLUMNS), write_batch
    )
    return warehouse.read(STAGED)


def merge_place_counts(
    txn: LoadTransaction, updated_counts: DataFrame, corrections: DataFrame
) -> None:
    """Upsert invalid place counts and update the flag where a correction was added or removed since the last batch.

    The table is partitioned by a hash bucket of the place. Only the affected buckets are read and rewritten.
    """
    bucket = F.pmod(F.xxhash64(PROVINCE), F.lit(NUM_PLACE_BUCKETS))
    resolved = materialize(
        corrections.dropna().select(F.col("originale").alias(PROVINCE)).distinct()
    )
    places = materialize(updated_counts.withColumn("bucket", bucket))
    if txn.has(PLACE_ERRORS):
        status_changes = (
            resolved.union(txn.read(RESOLVED_PLACES))
            .groupBy(PROVINCE)
            .count()
            .filter("count = 1")
        )
        affected = union_all([places, status_changes.withColumn("bucket", bucket)])
        existing = txn.read_partitions(PLACE_ERRORS, affected, "bucket").drop(
            "corrected"
        )
        places = places.union(
            join_lookup(
                existing, places.select(PROVINCE), [PROVINCE], "left_anti", [PROVINCE]
            )
        )
    flagged = join_lookup(
        places, resolved.withColumn("corrected", F.lit(True)), [PROVINCE], "left"
    )
    txn.replace_partitions(
        PLACE_ERRORS, flagged.fillna(False, "corrected").repartition("bucket"), "bucket"
    )
    txn.replace(RESOLVED_PLACES, resolved)


def stream_place_errors(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain the list of unresolved places, with their counts and first and last import times.

    Each micro-batch emits only the places it contains. Corrected places are counted too, so adding or
    removing a correction drops the place from the list or restores it in the next micro-batch.
    """
    landing = Landing(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    places = filter_unofficial(
        normalize_entered_values(
            landing.stream(RESPONSES, batch_bytes), PLACE_COLUMNS, [IMPORTED_AT]
        ),
        landing.provinces,
    )
    counts = places.groupBy(F.col(ENTERED_COLUMN).alias(PROVINCE)).agg(
        F.count("*").alias("n_answers"),
        F.min(IMPORTED_AT).alias("first_seen"),
        F.max(IMPORTED_AT).alias("last_seen"),
    )

    def write_batch(txn: LoadTransaction, updated_counts: DataFrame) -> None:
        merge_place_counts(txn, updated_counts, get_active_corrections(txn, landing))

    load_stream(
        warehouse, "place_errors", counts, write_batch, "update", large_state=True
    )
    return warehouse.read(PLACE_ERRORS).filter("NOT corrected").select(counts.columns)


def stream_daily_submissions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Count responses and reports of violence by submission date, including late-arriving responses."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses = (
        Landing(spark, source_dir)
        .stream(RESPONSES, batch_bytes)
        .withColumn(SUBMITTED_AT, parse_submission_time(SUBMITTED_AT))
    )
    is_late = (
        epoch_micros(IMPORTED_AT) - epoch_micros(SUBMITTED_AT)
        > LATE_AFTER_HOURS * 3600 * 10**6
    )
    daily_counts = responses.groupBy(
        F.col(SUBMITTED_AT).cast("date").alias("sent_day")
    ).agg(
        F.count("*").alias("n_responses"),
        F.count_if(parse_yes_no(SAW_VIOLENCE)).alias("n_violence"),
        F.count_if(is_late).alias("n_late"),
    )
    load_stream(
        warehouse,
        "daily_submissions",
        daily_counts,
        lambda txn, batch_df: txn.replace(DAILY_COUNTS, batch_df),
        "complete",
    )
    return warehouse.read(DAILY_COUNTS)
