"""Tests that source mixing reaches its target shares through reproducible Poisson sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkledger.llm import queries
from linkledger.llm.mixing import mix_sources
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_df, with_conflicting_columns

SCHEMA_DDL = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        F.when(F.col("id") < 20_000, "web")
        .when(F.col("id") < 26_000, "books")
        .when(F.col("id") < 29_000, "spam")
    )
    text = F.repeat(F.lit("x"), F.when(source == "books", 30).otherwise(10))
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def test_character_shares_match_weights_and_copy_counts_are_poisson(docs):
    mixed_pdf = (
        mix_sources(docs, {"web": 5, "books": 3, None: 2, "absent": 7}, epochs=2)
        .toPandas()
        .fillna("none")
    )
    chars_by_source = mixed_pdf.text.str.len().groupby(mixed_pdf.source).sum()
    assert (chars_by_source / 780_000).to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "none": 0.2}, rel=0.04
    )

    web_pdf = mixed_pdf[mixed_pdf.source == "web"]
    rate = 0.5 * 780_000 / 200_000
    copy_count_histogram = Counter(np.bincount(web_pdf.doc_id, minlength=20_000))
    for count in range(8):
        expected = 20_000 * math.exp(-rate) * rate**count / math.factorial(count)
        assert abs(copy_count_histogram[count] - expected) < 4 * math.sqrt(expected)
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mixed_pdf.doc_id, mixed_pdf.index)[0, 1]) < 0.02
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_sample(df, seed):
        return mix_sources(df, seed=seed).select("doc_id", "copy").toArrow()

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(3), 1)
        != collect_sample(docs, 2)
    )


def test_small_source_is_upsampled_thousands_of_times(spark):
    df = create_df(
        spark, [(1, "x" * 1_000_000, "large"), (2, "x" * 100, "tiny")], SCHEMA_DDL
    )
    copies = collect_sorted_rows(
        mix_sources(df, exponent=0).where("source = 'tiny'"), "copy", "n_copies"
    )
    assert abs(len(copies) - 5000) < 4 * math.sqrt(5000)
    assert copies == [(copy, len(copies)) for copy in range(len(copies))]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "abc", "a"),
        (1, None, "a"),
        *[(2, "abc", None)] * 2,
        (3, "", "blank"),
        (4, None, "blank"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(create_df(spark, rows, SCHEMA_DDL)), epochs=30
    )
    counts_df = mixed_df.groupBy("doc_id", "n_copies", "`a.b c`").agg(
        (F.count("*") / F.col("n_copies")).alias("rows")
    )
    assert collect_sorted_rows(counts_df.drop("n_copies")) == [
        (None, "extra", 1),
        (1, "extra", 1),
        (2, "extra", 2),
    ]
    assert mix_sources(create_df(spark, [], SCHEMA_DDL)).collect() == []
    assert mix_sources(create_df(spark, rows, SCHEMA_DDL), weights={}).collect() == []


def test_query_samples_about_one_epoch(spark, samples):
    data_dir = str(samples / "sf0.01")
    mixed_df = queries.source_mixture(spark, data_dir)
    assert mixed_df.count() == pytest.approx(
        queries.load_documents(spark, data_dir).count(), rel=0.15
    )
