"""Tests that Python tasks receive their rows in batches of bounded size."""

from pyspark.sql import functions as F

from linkledger.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_partitions

TEXT_BYTES = 50_000


def collect_batch_sizes(spark) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [len(batch) * TEXT_BYTES]})

    texts_df = spark.range(600, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    )
    return [
        row.size
        for row in map_partitions(texts_df, measure_batches, "size long").collect()
    ]


def test_default_batch_size_limits_batches_of_long_texts(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == 600 * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_session_batch_size_overrides_default(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "20m"})
    assert max(collect_batch_sizes(spark)) > 2 * BATCH_BYTES
