"""Tests that WARC archives contain every page, are deterministic, and fail to read when corrupted."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from linkledger.llm import queries
from linkledger.llm.storage import new_file
from linkledger.llm.warc import read_archives, write_archives
from linkledger.llm.warc_records import read_records
from linkledger.session import SPARK_ERRORS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df, generate_prose, with_conflicting_columns

SCHEMA_DDL = "page_id long, url string, html string"
# Synthetic pages. One mimics a WARC record to exercise the reader's handling of record boundaries.
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{generate_prose(page_id % 50)}</p>",
        )
        for page_id in range(100, 180)
    ),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://example.org/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "https://example.org/long", generate_prose(4, 30_000)),
    (5, "https://example.org/twice", "😀"),
    (5, "https://example.org/twice", "😀"),
    (None, "https://example.org/no-id", "😀"),
]


def expected_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None)
            if page_id == canonical_id or len(payload) < min_bytes
            else ("revisit", canonical_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


def select_record_metadata(archives_df):
    return archives_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def write_small_archives(pages_df, folder: Path):
    return write_archives(pages_df, str(folder), file_bytes=5000, shard_bytes=60_000)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("archives")
    write_small_archives(
        with_conflicting_columns(create_df(spark, PAGES, SCHEMA_DDL)), folder
    )
    return folder


def test_every_page_round_trips_as_response_or_revisit(spark, written):
    archives_df = read_archives(spark, str(written))
    assert_same_rows(select_record_metadata(archives_df), expected_records(PAGES))
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for page_id, payload in collect_sorted_rows(
        archives_df.where("record_type = 'response'"), "page_id", "payload"
    ):
        assert payload == expected_payloads[page_id]


def test_records_are_sorted_and_files_roll_over_at_size_limit(spark, written):
    locations = collect_sorted_rows(
        read_archives(spark, str(written)), "file", "offset", "length", "page_id"
    )
    assert [page_id for *_, page_id in locations] == [
        None,
        *sorted(page[0] for page in PAGES[:-1]),
    ]
    files = read_archive_bytes(written)
    assert len({name.split("-")[1] for name in files}) > 1
    for name, content in files.items():
        assert (
            len(content) <= 5000
            or sum(location[0] == name for location in locations) == 1
        )
    for name, offset, length, _ in locations:
        assert gzip.decompress(files[name][offset : offset + length]).startswith(
            b"WARC/1.1\r\n"
        )


def test_revisits_reference_response_with_same_digest(written):
    records = []
    for path in written.glob("*.warc.gz"):
        with path.open("rb") as stream:
            records += [record.fields for record in read_records(stream)]
    digest_by_record_id = {
        r["WARC-Record-ID"]: r["WARC-Payload-Digest"]
        for r in records
        if r["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert revisits and all(
        digest_by_record_id[r["WARC-Refers-To"]] == r["WARC-Payload-Digest"]
        for r in revisits
    )


def test_rerun_after_interruption_is_byte_identical_with_different_partitioning(
    spark, written, tmp_path
):
    name = next(iter(read_archive_bytes(written)))
    with pytest.raises(InterruptedError), new_file(str(tmp_path / name)) as stream:
        stream.write(b"half a file")
        raise InterruptedError
    assert read_archive_bytes(tmp_path) == {}

    manifest_df = write_small_archives(
        create_df(spark, PAGES[::-1], SCHEMA_DDL).repartition(3), tmp_path
    )
    assert read_archive_bytes(tmp_path) == read_archive_bytes(written)
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in read_archive_bytes(written).items()
    ]
    assert (
        collect_sorted_rows(manifest_df, "file", "n_bytes", "sha256")
        == expected_manifest
    )


def test_payloads_below_min_revisit_bytes_stay_responses_and_truncated_file_raises(
    spark, tmp_path
):
    write_archives(
        create_df(spark, PAGES, SCHEMA_DDL), str(tmp_path), min_revisit_bytes=10
    )
    assert_same_rows(
        select_record_metadata(read_archives(spark, str(tmp_path))),
        expected_records(PAGES, min_bytes=10),
    )
    ((name, content),) = read_archive_bytes(tmp_path).items()
    (tmp_path / name).write_bytes(content[:-5])
    with pytest.raises(SPARK_ERRORS, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    write_archives(create_df(spark, [], SCHEMA_DDL), str(tmp_path))
    assert (
        read_archive_bytes(tmp_path) == {}
        and read_archives(spark, str(tmp_path)).isEmpty()
    )


def test_archived_pages_query_matches_reference_on_sample_data(spark, samples):
    folder = str(samples / "sf0.001")
    pages = collect_sorted_rows(
        spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "url", "html"
    )
    assert_same_rows(
        select_record_metadata(queries.archived_pages(spark, folder)),
        expected_records(pages),
    )
