"""Input helpers shared by multiple queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkledger.operators.metrics import compute_link_metrics
from linkledger.operators.windows import day_window
from linkledger.plans.publishing import import_reports
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse


def load_day_sources(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    """Load the views for one report day, along with all participants."""
    data = Dataset(spark, data_dir)
    return day_window(data.views, day), data.participants


def load_day_link_metrics(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Compute link metrics for one report day, including the ``report_day`` column that operators expect."""
    return compute_link_metrics(*load_day_sources(spark, data_dir, day))


def create_warehouse_with_reports(data: Dataset) -> Warehouse:
    """Create a scratch warehouse and seed its report table with a copy of the dataset's stored reports."""
    warehouse = Warehouse.scratch(data.spark)
    import_reports(warehouse.reports, data.stored_reports)
    return warehouse


def stored_reports(warehouse: Warehouse) -> DataFrame:
    """Read the full report table, matching the schema of the dataset's stored reports."""
    return warehouse.reports.read().drop("is_total")
