"""Parse the raw view feed into typed page views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.tenants import VIEW_COLUMNS
from linkledger.plans.loading import store_messages
from linkledger.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    PAGE_VIEWS,
    TIMESTAMP_NTZ,
    build_schema,
)
from linkledger.sources.versioned import TableLayout, WriterOffset
from linkledger.sources.warehouse import Warehouse
from linkledger.streaming.job import StreamingJob

_RECEIVED_VIEWS_SCHEMA = build_schema(
    *PAGE_VIEWS, message_id=LONG, received_at=TIMESTAMP_NTZ, late=BOOLEAN, day=DATE
)


class MessageIngest(StreamingJob):
    """Deduplicates view messages, writing valid ones to ``received_views`` and the rest to the quarantine table."""

    name = "message_ingest"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.views = warehouse.table(
            "received_views", TableLayout(_RECEIVED_VIEWS_SCHEMA, day="day")
        )

    def update(self, batch_df: DataFrame, offset: WriterOffset) -> None:
        """Store new messages, skipping duplicate deliveries."""
        store_messages(self.warehouse, self.views, batch_df, offset)

    def read(self) -> DataFrame:
        """Return one row per message, with its validation verdict and, if valid, the parsed view."""
        valid_df = self.views.read().withColumn("verdict", F.lit("ok"))
        messages_df = valid_df.unionByName(
            self.warehouse.quarantine.read(), allowMissingColumns=True
        )
        return messages_df.select(
            "message_id", "tenant", "received_at", "verdict", *VIEW_COLUMNS, "late"
        )
