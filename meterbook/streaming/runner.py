"""Run checkpointed streaming queries that can be stopped and resumed at any time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterbook.folders import materialized
from meterbook.schemas import Table, ddl
from meterbook.session import session_settings
from meterbook.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame], None]

_SMALL_STATE_PARTITIONS = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries into a warehouse, with one checkpoint per table under its root.

    With a trigger ``interval`` such as '1 minute', a query runs until it is stopped. Without one,
    it processes the available data and terminates; the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Runner":
        """Create a runner that processes all available data into a temporary warehouse."""
        return cls(Warehouse.temporary(spark))

    def append(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append each row exactly once. Read the table with ``appended``."""
        writer = df.select(*table.columns).writeStream.partitionBy(*table.partition_by)
        path = self.warehouse.location(table)
        return self._start(table, writer.format("parquet").option("path", path))

    def appended(self, table: Table) -> DataFrame:
        """Read the rows committed by ``append``, ignoring files from uncommitted batches."""
        reader = self.warehouse.spark.read.schema(ddl(table.columns))
        return reader.parquet(self.warehouse.location(table))

    def for_each_batch(
        self, table: Table, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``, which updates a warehouse table.

        The last batch is replayed after a crash, so ``handler`` must be idempotent.
        """
        self.warehouse.create(table)
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )
        return self._start(table, writer)

    def maintain(
        self,
        table: Table,
        agg_df: DataFrame,
        handler: BatchHandler,
        mode: str,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Like ``for_each_batch``, for an aggregation in 'update' or 'complete' mode.

        ``handler`` receives a materialized copy of the output. The batch itself can be read only
        once, and carries optimizer constraints inferred from its input that do not hold for rows
        from the state store. Set ``large_state`` for millions of keys rather than thousands.
        """
        spark = self.warehouse.spark

        def process_materialized_batch(batch_df: DataFrame) -> None:
            with materialized(spark, batch_df) as materialized_df:
                handler(materialized_df)

        with session_settings(spark, _get_state_store_conf(spark, large_state)):
            return self.for_each_batch(table, agg_df, process_materialized_batch, mode)

    def _start(self, table: Table, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{self.warehouse.root}/checkpoints/{table.layer}.{table.name}"
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def _get_state_store_conf(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return the state store settings, which are fixed when a query first starts.

    Every state partition writes files in every batch and Spark never coalesces the partitions, so
    their number is capped at the useful parallelism. Large state is kept off-heap in RocksDB
    unless the session already configures a provider.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism if large_state else 0,
        _SMALL_STATE_PARTITIONS,
    )
    conf = {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions)
        )
    }
    if large_state:
        conf[_STATE_STORE_PROVIDER_KEY] = spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    return conf


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
