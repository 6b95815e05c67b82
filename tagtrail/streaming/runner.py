"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtrail.functions.times import format_interval
from tagtrail.sources.parquet_table import ParquetTable
from tagtrail.sources.tables import BatchToken, Table, TableSpec


class StreamFolder(NamedTuple):
    """The shared directory for one stream's checkpoint and tables. `partition` is the tables' partition period."""

    spark: SparkSession
    path: str
    partition: timedelta | None = None

    @property
    def checkpoint(self) -> str:
        """The stream's checkpoint location."""
        return f"{self.path}/checkpoint"

    def table(self, name: str, spec: TableSpec) -> ParquetTable:
        """Open one of the stream's tables."""
        return ParquetTable(
            self.spark,
            f"{self.path}/{name}",
            replace(spec, period=spec.time and self.partition),
        )


class LiveTable(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        await_all([self.query])
        return self.table.read()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchToken], None],
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that caches each micro-batch and passes it to `handler`.

    The query triggers every `trigger_interval`, or processes the available data and stops if that is None. After a
    failure, the last micro-batch is replayed with the same batch token. The query ID is stored in the checkpoint, so
    a query restarted with a new checkpoint is not mistaken for a replay.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch.persist()
        try:
            handler(batch, BatchToken(stream_id, batch_id))
        finally:
            batch.unpersist()

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": format_interval(trigger_interval)}
    )
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
    return writer.foreachBatch(process_cached_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
