"""Read and write CSV files partitioned by tenant (``FOLDER/tenant=<name>/``) in a lossless dialect.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, whitespace and line
breaks are preserved, and timestamps have microsecond precision. Tenant names that are not path-safe are URL-encoded
and prefixed with ``~``. Compression is inferred from the file extension, such as ``.gz``.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.schemas import STRING, build_schema
from linkledger.session import materialize

_SAFE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_-]*\z"

_DIALECT = {
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from strings that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "multiLine": "true",
}


def write_tenant_files(
    df: DataFrame, folder: str, order: Sequence[str] = (), **options: str | int
) -> None:
    """Write ``df`` with headers to a new ``folder``, one file per tenant and Spark partition, sorted by ``order``.

    ``options`` are passed to Spark's writer, e.g. ``compression``, or ``maxRecordsPerFile`` to split files further.
    """
    tenant = F.col("tenant")
    partition_value = F.when(tenant.rlike(_SAFE_NAME_PATTERN), tenant).otherwise(
        F.concat(F.lit("~"), F.url_encode(tenant))
    )
    encoded_df = df.withColumn("tenant", partition_value).sortWithinPartitions(
        "tenant", *order
    )
    encoded_df.write.partitionBy("tenant").options(
        **_WRITE_OPTIONS, **options, header="true"
    ).csv(folder)


def _read_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    # By default Spark also reads "" as null. A nullValue that never occurs keeps empty strings distinct from nulls.
    reader = spark.read.schema(schema).options(
        **_READ_OPTIONS, nullValue=uuid.uuid4().hex, **options
    )
    return reader.csv(folder)


def _with_tenant_from_path(df: DataFrame) -> DataFrame:
    tenant = F.col("tenant")
    decoded = F.when(
        tenant.startswith("~"), F.try_url_decode(F.substr(tenant, F.lit(2)))
    )
    return df.withColumn("tenant", F.coalesce(decoded, tenant))


def read_tenant_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_tenant_files`, failing on any malformed record."""
    df = _read_csv(spark, folder, schema, header="true", mode="FAILFAST", lineSep="\n")
    return _with_tenant_from_path(df).select(*schema.names)


class DumpReadResult(NamedTuple):
    """Parsed ``rows``, rejected records (``unreadable``), and ``tenants`` flagged ``whole`` if their dump is complete."""

    rows: DataFrame
    unreadable: DataFrame
    tenants: DataFrame


def read_tenant_dumps(
    spark: SparkSession, folder: str, schema: StructType, line_sep: str = "\n"
) -> DumpReadResult:
    """Read externally produced CSV dumps, rejecting records that don't match ``schema``.

    Fields are mapped by position, so a file whose header doesn't list the expected columns in order is rejected
    entirely ('bad_header'). That tenant's other files are also rejected, since they would load only part of its
    table ('incomplete_dump'). Other tenants are not affected.
    """
    columns = [name for name in schema.names if name != "tenant"]
    schema_with_raw = build_schema(*schema, raw=STRING)
    parsed_df = _read_csv(
        spark,
        folder,
        schema_with_raw,
        columnNameOfCorruptRecord="raw",
        lineSep=line_sep,
    )
    # Parse all columns once up front: Spark only detects malformed fields in the columns that a query reads.
    records_df = materialize(
        _with_tenant_from_path(
            parsed_df.withColumn("file", F.col("_metadata.file_path"))
        )
    )

    # A header never parses as the column types, so it always ends up in the corrupt record column.
    is_header = F.regexp_replace("raw", r'["\s\ufeff]', "").eqNullSafe(
        ",".join(columns)
    )
    file_status_df = materialize(
        records_df.groupBy("tenant", "file").agg(F.bool_or(is_header).alias("usable"))
    )
    tenant_status_df = materialize(
        file_status_df.groupBy("tenant").agg(F.bool_and("usable").alias("whole"))
    )
    reject_reason = F.when(~F.col("usable"), "bad_header").when(
        ~F.col("whole"), "incomplete_dump"
    )
    reject_reason = reject_reason.when(F.col("raw").isNotNull(), "bad_record")
    # There may be too many files to broadcast, so join the file status to the rejected records only.
    flagged_df = records_df.where(~is_header).join(
        F.broadcast(tenant_status_df), "tenant"
    )
    is_valid = F.col("whole") & F.col("raw").isNull()
    rejected_df = flagged_df.where(~is_valid).join(file_status_df, ["tenant", "file"])
    record = F.coalesce("raw", F.to_csv(F.struct(*columns), _WRITE_OPTIONS))
    return DumpReadResult(
        flagged_df.where(is_valid).select(*schema.names),
        rejected_df.select(
            "tenant", "file", reject_reason.alias("problem"), record.alias("record")
        ),
        tenant_status_df,
    )
