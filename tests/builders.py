"""Builders for small test tables. Tests specify only the relevant values; all other columns are null."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkledger import schemas
from linkledger.sources.dataset import TABLE_SCHEMAS

DAY = date(2025, 2, 1)
RUN_TIME = datetime(2025, 2, 9, 23, 0, 0)

_PARSERS_BY_TYPE = {
    schemas.TIMESTAMP_NTZ: datetime.fromisoformat,
    schemas.DATE: date.fromisoformat,
    schemas.AMOUNT: Decimal,
}


def view(
    campaign_id=1,
    link="a",
    participant_id=None,
    created="2025-02-01 12:00:00",
    tenant="t",
) -> dict:
    return dict(
        tenant=tenant,
        campaign_id=campaign_id,
        view_r=link,
        participant_id=participant_id,
        created=created,
    )


def make_participant(id, tenant="t", **columns) -> dict:
    return dict(tenant=tenant, id=id, **columns)


def make_change(change_id, id, changed_at, op="update", tenant="t", **columns) -> dict:
    return dict(
        change_id=change_id,
        op=op,
        changed_at=changed_at,
        tenant=tenant,
        id=id,
        **columns,
    )


def make_message(
    message_id, payload, received_at="2025-02-01 12:30:00", tenant="t"
) -> dict:
    return dict(
        message_id=message_id, tenant=tenant, received_at=received_at, payload=payload
    )


def stored_row(tenant="t", report_day="2025-02-01", link="old", **columns) -> dict:
    row = dict(
        tenant=tenant,
        report_day=report_day,
        date="2025-01-01",
        campaign_id=1,
        link=link,
        created="2025-02-02",
    )
    return row | columns


def create_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from ``rows``, parsing any timestamps, dates and amounts given as strings."""

    def parse_value(column: str, value: object) -> object:
        return (
            _PARSERS_BY_TYPE.get(schema[column].dataType, str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset with the given rows. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def catalogue(tenant: str, without: tuple[str, ...] = ()) -> list[dict]:
    """Return a tenant's catalogue rows, excluding the tables and ``table.column`` entries in ``without``."""
    table_schemas = {
        "view": schemas.PAGE_VIEWS,
        "participant": schemas.PARTICIPANTS,
        "dashboard_report": schemas.DASHBOARD,
    }
    return [
        dict(tenant=tenant, table_name=table, column_name=column, data_type="text")
        for table, schema in table_schemas.items()
        for column in schema.names
        if column != "tenant"
        and table not in without
        and f"{table}.{column}" not in without
    ]
