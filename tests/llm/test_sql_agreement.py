"""Tests that Spark queries match their reference SQL in DuckDB, on sample data and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkledger.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicate_groups,
            queries_sql.EXACT_DUPLICATE_GROUPS,
            id="exact_duplicate_groups",
        ),
        pytest.param(
            queries.document_quality, queries_sql.BASE_QUALITY, id="document_quality"
        ),
    ],
)
def test_query_matches_reference_sql(spark, samples, tmp_path, query, sql):
    edge_case_rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, (_, text) in enumerate(make_edge_case_rows())
    ]
    pq.write_table(pa.Table.from_pylist(edge_case_rows), tmp_path / "documents.parquet")
    for data_dir in (samples / "sf0.001", tmp_path):
        with duckdb.connect() as connection:
            connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
                "documents"
            )
            expected = connection.sql(sql)
            actual_df = query(spark, str(data_dir))
            expected_types = [
                str(dtype).lower().replace("varchar", "string")
                for dtype in expected.types
            ]
            assert actual_df.dtypes[: len(expected_types)] == list(
                zip(expected.columns, expected_types, strict=True)
            )
            assert_same_rows(actual_df.select(expected.columns), expected.fetchall())
