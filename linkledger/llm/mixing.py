"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's *rate* is the expected number of copies per document needed to reach its target share of the output.
Each document's copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling on
a hash. No task needs to see a whole source, and the counts are deterministic across task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.frames import temp_column_name, text_or_empty, join_lookup
from linkledger.session import materialize

# The CDF table covers this many standard deviations on each side of the mean, plus a margin for small means.
# The truncated tail probability is below the resolution of the hash.
_DEVIATIONS, _MARGIN = 9, 20
_HASH_BITS = 53
_COPIES_PER_TASK = 256


def _compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Compute ``target_weight`` and ``rate`` for each source with a positive weight and size."""
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        map_args = [
            F.lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        source_weight = F.create_map(*map_args).cast("map<string,double>")[
            F.col("source")
        ]
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            source_weight
        )
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    sources = materialize(
        sizes.withColumn("weight", weight).where("size > 0 AND weight > 0")
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * epochs * F.lit(total_size) / F.col("size")
    return sources.select("source", share.alias("target_weight"), rate.alias("rate"))


def _with_copy_count_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cumulative``, the Poisson CDF evaluated at ``least``, ``least`` + 1, ... copies."""
    rate, count = F.col("rate"), F.col("count")
    half_width = _DEVIATIONS * F.sqrt(rate) + _MARGIN
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    # P(k) = P(k - 1) * rate / k. Summing in log space and normalizing afterwards avoids exp(-rate), which underflows.
    unnormalized_pmf = F.exp(
        F.sum(F.when(count > 0, F.log(rate / count)).otherwise(0.0)).over(
            running_window
        )
    )
    table = rates.withColumn("count", F.explode(counts)).withColumn(
        "relative", unnormalized_pmf
    )
    table = table.withColumn(
        "chance",
        F.sum("relative").over(running_window) / F.sum("relative").over(source_window),
    )
    return table.groupBy(*rates.columns).agg(
        F.min("count").alias("least"),
        F.sort_array(F.collect_list("chance")).alias("cumulative"),
    )


def _replicate_rows(df: DataFrame, row_hash: Column, max_rate: float) -> DataFrame:
    """Repeat each row ``n_copies`` times, spreading heavily replicated rows across tasks to avoid skew."""
    last_copy = F.col("n_copies") - 1
    blocks = df.where(last_copy >= 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK)))
    )
    if max_rate > _COPIES_PER_TASK:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = blocks.where("copy = 0").union(
            blocks.where("copy > 0").repartition(n_partitions, row_hash, "copy")
        )
    return blocks.withColumn(
        "copy",
        F.explode(
            F.sequence("copy", F.least(F.col("copy") + _COPIES_PER_TASK - 1, last_copy))
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` in ``docs`` to its target share and return the rows in random order.

    ``weights`` are relative, and unlisted sources are excluded. If omitted, a source's weight is its size raised
    to ``exponent``: 1 keeps the original proportions and 0 makes them uniform. ``size`` is the document size,
    in characters by default. The expected output size is ``epochs`` times the size of the included sources.

    Each copy has all input columns, its source's ``target_weight`` and ``rate``, its document's ``n_copies``,
    a zero-based ``copy`` index, and the ``shuffle_key`` by which the result is sorted.

    A null source is treated like any other source. Sources of size zero, such as those with only null or empty
    texts, are excluded. The random draw depends only on the seed, id, source and text, so null ids are supported
    and duplicate rows each get the same number of copies.
    """
    if epochs <= 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs must be positive, and no weight negative.")
    size = F.length(text_or_empty()) if size is None else size
    sources = materialize(
        _with_copy_count_cdf(
            _compute_sampling_rates(docs, size, weights, exponent, epochs)
        )
    )
    max_rate = sources.agg(F.max("rate")).first()[0] or 0

    source_col = temp_column_name()
    hash_col = temp_column_name()
    source = F.col(source_col)
    row_hash = F.col(hash_col)
    hashed = docs.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", "source", text_or_empty())
    )
    hashed = join_lookup(hashed, sources, "source", source_col, "inner")

    uniform = F.shiftrightunsigned(row_hash, 64 - _HASH_BITS) / float(1 << _HASH_BITS)
    n_copies = source["least"] + F.size(
        F.filter(source["cumulative"], lambda prob: prob <= uniform)
    )
    with_counts = hashed.withColumns(
        {
            "target_weight": source["target_weight"],
            "rate": source["rate"],
            "n_copies": n_copies,
        }
    ).drop(source_col)
    copies = _replicate_rows(with_counts, row_hash, max_rate)
    return (
        copies.withColumn("shuffle_key", F.xxhash64(row_hash, "copy"))
        .drop(hash_col)
        .orderBy("shuffle_key")
    )
