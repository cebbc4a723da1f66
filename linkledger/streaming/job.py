"""Base class and shared helpers for streaming jobs.

Late data is never dropped, so no job uses a watermark. Jobs that need past events log them in warehouse tables,
partitioned by day or sorted by participant, and a micro-batch reads only the days and keys that it affects. Every
non-idempotent write carries the batch's offset, so a batch that Spark replays after a restart is applied exactly once.
"""

from abc import ABC, abstractmethod
from contextlib import suppress
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkledger.plans.maintenance import compact_small_files
from linkledger.session import checkpoint
from linkledger.sources.versioned import (
    TableLayout,
    WriterOffset,
    VersionedTable,
    WriteConflictError,
)
from linkledger.sources.warehouse import Warehouse

REFRESH_SECONDS = 60
BATCHES_BETWEEN_MERGES = 30


class StreamingJob(ABC):
    """Keeps warehouse tables up to date. The checkpoint lives in the same warehouse, as the two must stay in sync."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def prepare(self) -> None:
        """Run any setup required before the first micro-batch."""

    @abstractmethod
    def update(self, batch_df: DataFrame, offset: WriterOffset) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, and periodically compact the small files that the batches produce."""
        self.update(batch_df, WriterOffset(self.name, batch_id))
        if (batch_id + 1) % BATCHES_BETWEEN_MERGES == 0:
            for table in list(self.warehouse.tables_in_use.values()):
                # If another job is writing to the table, defer compaction to the next cycle.
                with suppress(WriteConflictError):
                    compact_small_files(
                        table, min_parts=BATCHES_BETWEEN_MERGES // 2 + 1
                    )

    def start(
        self,
        stream_df: DataFrame,
        drain: bool = False,
        trigger_seconds: float = REFRESH_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the query. It triggers every ``trigger_seconds``, or with ``drain``, stops once caught up."""
        self.prepare()
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
        )
        return writer.trigger(**trigger).foreachBatch(self.process).start()

    def wait(self, query: StreamingQuery) -> None:
        """Block until a query returned by :meth:`start` terminates."""
        query.awaitTermination()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream_df`` and return the result."""
        self.wait(self.start(stream_df, drain=True))
        return self.read()


def tenant_day_layout(schema: StructType, dated_by: str | None = None) -> TableLayout:
    """Return an output layout partitioned by tenant and day, so that a batch rewrites only the partitions it changes."""
    return TableLayout(
        schema, by_tenant=True, day="day", order=["tenant"], dated_by=dated_by
    )


def increment_counters(
    table: VersionedTable,
    increments_df: DataFrame,
    key_cols: list[str],
    offset: WriterOffset,
) -> None:
    """Add ``increments_df`` to the table's running totals, grouped by ``key_cols``."""
    increments_df = checkpoint(increments_df)
    version = table.latest()
    entries = version.parts_of(table.units_of(increments_df))
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in key_cols
    ]
    table.rewrite(
        version,
        entries,
        table.read(entries)
        .unionByName(increments_df)
        .groupBy(*key_cols)
        .agg(*sum_exprs),
        offset,
    )
