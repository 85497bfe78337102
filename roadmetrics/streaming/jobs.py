"""Streaming job lifecycle: start a query, process available input and read the result."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadmetrics.streaming.sinks import BatchTable, MessageTable
from roadmetrics.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    The checkpoint is stored in the warehouse under the job's name, so a job recreated on the same
    warehouse resumes where the previous run stopped. Its ``tables`` are compacted only after a batch
    is written to all of them, so a replay never needs a row version that compaction has removed.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    tables: Sequence[BatchTable | MessageTable] = ()
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. If omitted, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path(f"_streams/{self.name}"))
            .trigger(**trigger)
            .foreachBatch(self._write_and_tidy)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available input and return the stored result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)
        for table in self.tables:
            table.tidy(batch_id)
