"""Run checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimtide.session import is_local, session_defaults
from claimtide.sources.catalog import LIVE, publish_table_view
from claimtide.sources.storage import SnapshotTable, StoredTable

# These streams never evict keys, so state must be stored on disk instead of in executor memory.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """The location of a stream's checkpoint and tables, and its trigger interval.

    Attributes:
        target: The warehouse directory.
        name: The stream's directory in the live namespace, also used as the name of its published view.
        every: A trigger interval such as ``"5 minutes"``. If set, the stream runs until interrupted.
            Otherwise it stops after processing all available data.
    """

    target: str
    name: str
    every: str | None = None

    @property
    def path(self) -> str:
        """The stream's storage directory."""
        return f"{self.target}/{LIVE}/{self.name}"

    def publish(
        self, table: StoredTable, name: str | None = None, where: str = "true"
    ) -> None:
        """Publish the current contents of ``table`` in the live namespace. ``name`` defaults to the stream's name."""
        publish_table_view(self.target, LIVE, name or self.name, table, where)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    publish: Callable[[], object],
    live_table: LiveTable,
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its label, resuming from the checkpoint.

    An interrupted batch is replayed with the same label. ``publish`` is called at startup and
    after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"batch-{batch_id}")
        publish()

    publish()
    trigger = (
        {"processingTime": live_table.every}
        if live_table.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_defaults(
        stream_df.sparkSession, _build_state_store_conf(stream_df.sparkSession)
    ):
        query = writer.start(checkpointLocation=f"{live_table.path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_totals(totals: DataFrame, live_table: LiveTable) -> DataFrame:
    """Overwrite the live table with a low-cardinality streaming aggregate on each batch and return the table."""
    table = SnapshotTable(totals.sparkSession, live_table.path, totals.schema)
    run_stream(
        totals,
        table.replace,
        lambda: live_table.publish(table),
        live_table,
        mode="complete",
    )
    return table.read()


def _build_state_store_conf(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_STORE_CONF
    # Each shuffle partition opens its own state stores, and Spark's default of 200 is far too many for one machine.
    return {
        **_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
