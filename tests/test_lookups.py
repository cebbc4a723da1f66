"""Tests for ID lookups: range coalescing and prefiltering must retain every requested key."""

from hypothesis import given
from hypothesis import strategies as st
from linkledger.operators.lookups import IdRange, coalesce_ranges, prefilter_by_id
from linkledger.schemas import LONG, STRING, build_schema
from linkledger.session import materialize, create_local_df
from tests.compare import collect_sorted_rows

KEY_SCHEMA = build_schema(tenant=STRING, id=LONG)


def create_sorted_table(spark, folder, num_tenants: int, ids_per_tenant: int):
    df = spark.range(num_tenants * ids_per_tenant).selectExpr(
        f"string(100 + id DIV {ids_per_tenant}) AS tenant",
        f"id % {ids_per_tenant} AS id",
    )
    df.write.option("parquet.page.row.count.limit", 2000).parquet(str(folder))
    return spark.read.parquet(str(folder))


@given(
    st.sets(
        st.tuples(st.sampled_from("abc"), st.integers(-(10**5), 10**5)), min_size=1
    ),
    st.integers(3, 9),
)
def test_coalesce_ranges_covers_every_id_within_range_limit(keys, max_ranges):
    ranges = coalesce_ranges(
        [IdRange(tenant, row_id, row_id) for tenant, row_id in keys], max_ranges
    )
    assert len(ranges) <= max_ranges
    for tenant, row_id in keys:
        assert (
            sum(
                range_tenant == tenant and low <= row_id <= high
                for range_tenant, low, high in ranges
            )
            == 1
        )


def test_prefilter_handles_special_characters_boundary_ids_and_nulls(spark):
    tenants = ["", "O'Neil\\", "Z", "é", "￿", "😀"]
    keys = sorted(
        (tenant, row_id) for tenant in tenants for row_id in (-(2**63), 0, 2**63 - 1)
    )
    df = materialize(
        create_local_df(spark, [*keys, (None, 1), ("Z", None)], KEY_SCHEMA)
    )
    assert collect_sorted_rows(prefilter_by_id(df, df, KEY_SCHEMA.names)) == keys
    assert prefilter_by_id(df, df.where("id IS NULL"), KEY_SCHEMA.names).collect() == []
