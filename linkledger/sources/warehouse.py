"""The warehouse directory that holds the jobs' output tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions.times import report_day
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.operators.visitors import CAMPAIGN_KEY
from linkledger.session import new_scratch_path
from linkledger.sources.versioned import TableLayout, VersionedTable

_REPORTS_LAYOUT = TableLayout(
    schemas.REPORT, by_tenant=True, day="report_day", order=["tenant"], dated_by="date"
)
_VIEWS_LAYOUT = TableLayout(
    schemas.build_schema(
        *schemas.PAGE_VIEWS, message_id=schemas.LONG, report_day=schemas.DATE
    ),
    by_tenant=True,
    day="report_day",
    order=CAMPAIGN_KEY,
)
_PARTICIPANTS_LAYOUT = TableLayout(
    schemas.PARTICIPANT_CHANGES, by_tenant=True, order=PARTICIPANT_KEY
)
_QUARANTINE_LAYOUT = TableLayout(
    schemas.build_schema(
        *schemas.VIEW_MESSAGES, verdict=schemas.STRING, day=schemas.DATE
    ),
    day="day",
)


@dataclass(frozen=True)
class Warehouse:
    """The output tables under ``folder``, one subdirectory each. Tables are created on first write."""

    spark: SparkSession
    folder: str
    tables_in_use: dict[str, VersionedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory, for trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table, model or streaming checkpoint in this warehouse."""
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: TableLayout) -> VersionedTable:
        """Return a cached handle to the table with the given name and layout."""
        if name not in self.tables_in_use or self.tables_in_use[name].layout != layout:
            self.tables_in_use[name] = VersionedTable(
                self.spark, self.path(name), layout
            )
        return self.tables_in_use[name]

    def open(self, name: str) -> VersionedTable:
        """Open an existing table by name."""
        return VersionedTable.open(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an existing table."""
        return self.open(name).read()

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        table = self.table(name, TableLayout(df.schema.toNullable(), day=partition_by))
        return table.read(table.overwrite(df).parts)

    def record(self, name: str, df: DataFrame) -> None:
        """Append a small DataFrame to a run log table."""
        self.table(name, TableLayout(df.schema.toNullable())).append(
            df.hint("rebalance")
        )

    @property
    def reports(self) -> VersionedTable:
        """The daily reports, overwritten per (tenant, day) partition."""
        return self.table("reports", _REPORTS_LAYOUT)

    @property
    def views(self) -> VersionedTable:
        """All page views, partitioned by report day. ``message_id`` is set for views ingested from the feed."""
        return self.table("views", _VIEWS_LAYOUT)

    @property
    def feed_views(self) -> VersionedTable:
        """Only the views ingested from the feed, for jobs that read the remaining views from the dataset."""
        return self.table("feed_views", _VIEWS_LAYOUT)

    @property
    def participants(self) -> VersionedTable:
        """The participant change log. The latest version of each participant is its current state."""
        return self.table("participants", _PARTICIPANTS_LAYOUT)

    @property
    def quarantine(self) -> VersionedTable:
        """Invalid feed messages, deduplicated, with their payload, validation verdict and date received."""
        return self.table("quarantine", _QUARANTINE_LAYOUT)


def as_stored_views(views: DataFrame) -> DataFrame:
    """Convert page views to the schema of :attr:`Warehouse.views`."""
    return views.withColumn("report_day", report_day(F.col("created"))).to(
        _VIEWS_LAYOUT.schema
    )


def as_stored_participants(participants: DataFrame) -> DataFrame:
    """Convert participants to the schema of :attr:`Warehouse.participants`, as base versions that precede any change."""
    return participants.to(schemas.PARTICIPANT_CHANGES)
