"""A directory of source tables, each stored as ``NAME.parquet`` and read with its declared schema."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger import schemas

TABLE_SCHEMAS = {
    "page_views": schemas.PAGE_VIEWS,
    "participants": schemas.PARTICIPANTS,
    "participant_changes": schemas.PARTICIPANT_CHANGES,
    "view_messages": schemas.VIEW_MESSAGES,
    "stored_reports": schemas.STORED_REPORTS,
    "tenants": schemas.TENANTS,
    "tenant_columns": schemas.TENANT_COLUMNS,
    "tenant_lists": schemas.TENANT_LISTS,
}


@dataclass(frozen=True)
class Dataset:
    """The source tables of all tenants. Each table property lists its files once, on first access."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table, which is either a single Parquet file or a directory of them."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def views(self) -> DataFrame:
        """One row per page view."""
        return self.table("page_views")

    @cached_property
    def participants(self) -> DataFrame:
        """One row per sign-up, payment attempt or game entry."""
        return self.table("participants")

    @cached_property
    def changes(self) -> DataFrame:
        """CDC events that have not yet been applied to the participants table."""
        return self.table("participant_changes")

    @cached_property
    def messages(self) -> DataFrame:
        """Raw view messages that have not yet been ingested into the page views table."""
        return self.table("view_messages")

    @cached_property
    def stored_reports(self) -> DataFrame:
        """Report rows written by previous runs."""
        return self.table("stored_reports")

    @cached_property
    def tenants(self) -> DataFrame:
        """Tenant databases and their online status."""
        return self.table("tenants")

    @cached_property
    def catalogue(self) -> DataFrame:
        """One row per column of each tenant's tables."""
        return self.table("tenant_columns")

    @cached_property
    def tenant_lists(self) -> DataFrame:
        """The configured tenant lists, as JSON strings."""
        return self.table("tenant_lists")

    def tenant_list(self, name: str) -> DataFrame:
        """Return the configured tenant list with the given name."""
        return self.tenant_lists.where(F.col("list_name") == name)


def read_tenant_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file of tenant names into the same schema as :meth:`Dataset.tenant_list`."""
    # Spark reads no rows from an empty file; the aggregation turns that into one row that fails validation.
    body = F.coalesce(F.first("value"), F.lit(""))
    return spark.read.text(path, wholetext=True).agg(
        F.lit(path).alias("list_name"), body.alias("body")
    )
