"""Write each micro-batch of a stream in one warehouse transaction, with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import LoadTransaction, Warehouse

DEFAULT_BATCH_BYTES = 256 * 2**30
MIN_STATE_PARTITIONS = 8

_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def load_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[LoadTransaction, DataFrame], object],
    output_mode: str = "append",
    large_state: bool = False,
) -> None:
    """Call `write_batch` for each micro-batch that has arrived since the named stream last ran.

    The batch ID is committed together with the tables. If the run stops before Spark checkpoints the
    batch, the replay is detected and not written again. If no data has ever arrived, empty tables are
    created. `large_state` keeps state off-heap in RocksDB, unless the session is configured otherwise.
    """
    progress_key = f"streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(progress_key, -1):
            # A replayed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with warehouse.load() as txn:
            write_batch(txn, batch_df)
            txn.notes[progress_key] = batch_id

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    # Streaming partitions are never coalesced, and each has a state store that every batch opens and commits.
    n_partitions = max(
        MIN_STATE_PARTITIONS, warehouse.spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        **(_LARGE_STATE_CONFIG if large_state else {}),
    }
    with _query_start_lock, _temporary_conf_defaults(warehouse.spark, settings):
        query = writer.start(checkpointLocation=f"{warehouse.root}/{progress_key}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.note(progress_key) is None:
        with warehouse.load() as txn:
            write_batch(
                txn,
                create_seed_table(warehouse.spark, [], stream_df.schema.toNullable()),
            )
            txn.notes[progress_key] = -1


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. Queries started in the block keep a copy."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
