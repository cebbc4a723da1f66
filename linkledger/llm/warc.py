"""Write web pages as sharded, byte-for-byte reproducible WARC archives, and read them back.

Records are range-partitioned and sorted by page id, with boundaries that depend only on the input. Each task writes
one shard, rolling over to a new file whenever the next record would exceed the file size limit. Folder layout::

    pages-SSSSS-NNNNN.warc.gz   file NNNNN of shard SSSSS; file names sort in record order
    manifest/                   JSON Lines: each file with its record count, size in bytes and SHA-256
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkledger.llm.frames import join_skewed_groups, text_or_empty
from linkledger.llm.shards import Ranges, repartition_by_file
from linkledger.llm.storage import (
    new_file,
    open_file,
    publish_manifest,
    read_manifest,
    require_unpublished,
)
from linkledger.llm.tasks import CHUNK_BYTES, iter_chunk_slices, map_partitions
from linkledger.llm.warc_records import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    Capture,
    Record,
    compute_warc_digest,
    build_warcinfo_record,
    build_page_record,
    read_records,
    split_message,
)
from linkledger.session import materialize

# Placeholder for an unknown capture time. Using the current time would make the output nondeterministic.
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string"
_HEADER_BYTES = 500
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _find_revisits(digests_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates an earlier page's, with that page in the ``original`` column."""
    eligible_df = digests_df.where(F.col("payload_bytes") >= min_bytes)
    page_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    # SHA-1 collisions can be crafted, so also match on a second hash and the payload length.
    dedup_keys = ["sha1", "checksum", "payload_bytes"]
    groups_df = eligible_df.groupBy(*dedup_keys).agg(
        F.min(page_key).alias("original"), F.count("*").alias("group_size")
    )
    duplicates_df = join_skewed_groups(
        eligible_df, materialize(groups_df.where("group_size > 1")), dedup_keys
    )
    return duplicates_df.where(page_key != F.col("original")).select(
        "page_id", "tie", "original"
    )


def _iter_page_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[bytes]:
    """Yield a shard's compressed records. A revisit marker row (``original`` set) must directly precede its page."""
    revisit_key, original = None, None
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            for row in batch[chunk].to_pylist():
                key = row["page_id"], row["tie"]
                if row["original"]:
                    revisit_key, original = key, row["original"]
                    continue
                sha1 = hashlib.sha1(row["payload"]).digest()
                original_capture = (
                    Capture(original["page_id"], original["url"], sha1)
                    if key == revisit_key
                    else None
                )
                yield build_page_record(
                    Capture(row["page_id"], row["url"], sha1),
                    row["payload"],
                    date,
                    original_capture,
                )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_names = (
        f"pages-{first_batch['shard'][0].as_py():05d}-{file_index:05d}.warc.gz"
        for file_index in count()
    )
    records = _iter_page_records(chain([first_batch], batches), date)
    record = next(records, None)
    while record:
        file_name = next(file_names)
        warcinfo = build_warcinfo_record(file_name, date)
        n_records = 0
        n_bytes = len(warcinfo)
        checksum = hashlib.sha256(warcinfo)
        with new_file(f"{folder}/{file_name}") as stream:
            stream.write(warcinfo)
            while record and (n_records == 0 or n_bytes + len(record) <= file_bytes):
                stream.write(record)
                checksum.update(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                record = next(records, None)
        manifest_entry = {
            "file": file_name,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1_000_000_000,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``) and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Files are limited to ``file_bytes`` compressed bytes, unless
    a single record is larger. Each task writes about ``shard_bytes`` of uncompressed records, or more once
    ``MAX_SHARDS`` is reached. Payloads are shuffled only once: revisits are detected from digests, then unioned
    with the pages and matched to them by sort order.

    Null html is treated as an empty payload, and a null or empty URL is written as ``about:blank``. Pages with a
    null id are written first but have the lowest priority when choosing the original; ties on id are broken by
    URL. Exact duplicate rows produce identical records. Other columns are ignored, and empty input produces no
    archive files.
    """
    require_unpublished(folder)
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("tie", F.xxhash64(F.isnull("url"), "url", "payload"))
    digest_cols = {
        "sha1": F.sha1("payload"),
        "checksum": F.xxhash64("payload"),
        "payload_bytes": F.length("payload"),
    }
    digests_df = materialize(pages_df.withColumns(digest_cols).drop("payload"))

    ranges = Ranges.of(
        digests_df,
        ["page_id", "tie"],
        F.col("payload_bytes") + _HEADER_BYTES,
        shard_bytes,
    )
    combined_df = pages_df.unionByName(
        _find_revisits(digests_df, min_revisit_bytes), allowMissingColumns=True
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shard, folder=folder, date=date, file_bytes=file_bytes
    )
    publish_manifest(
        map_partitions(
            ranges.sort(combined_df, F.isnull("original")),
            write_partition,
            _MANIFEST_SCHEMA,
        ),
        folder,
    )
    return read_manifest(pages_df.sparkSession, folder, _MANIFEST_SCHEMA)


def _parse_page_record(file_name: str, record: Record) -> dict:
    warc_headers = record.fields
    http_headers, payload = split_message(record.block)
    is_response = warc_headers["WARC-Type"] == "response"
    if (
        is_response
        and compute_warc_digest(payload) != warc_headers["WARC-Payload-Digest"]
    ):
        raise ValueError(
            f"The payload at byte {record.offset} of {file_name} does not match its digest."
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in (PAGE_ID_HEADER, REFERS_TO_PAGE_ID_HEADER)
    )
    return {
        "page_id": page_id,
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
    }


def _read_file(folder: str, manifest_entry: dict) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes, bytes_read = [], 0, 0
    with open_file(f"{folder}/{manifest_entry['file']}") as stream:
        for record in read_records(stream):
            bytes_read += record.length
            if record.fields["WARC-Type"] != "warcinfo":
                pages.append(_parse_page_record(manifest_entry["file"], record))
                buffered_bytes += len(record.block) + _HEADER_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
                pages, buffered_bytes = [], 0
    if bytes_read != manifest_entry["n_bytes"]:
        raise ValueError(
            f"{manifest_entry['file']} has {bytes_read} bytes, but the manifest lists {manifest_entry['n_bytes']}."
        )
    yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page record in the files listed in the manifest, verifying lengths and digests.

    For a revisit record, ``payload`` is null and ``refers_to`` is the page id of the original response, while
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) still describe the full payload. ``file``, ``offset``
    and ``length`` locate the record for random access.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from _read_file(folder, manifest_entry)

    files_df = repartition_by_file(read_manifest(spark, folder, _MANIFEST_SCHEMA))
    return map_partitions(
        files_df, read_partition, from_arrow_schema(_PAGES_SCHEMA).toDDL()
    )
