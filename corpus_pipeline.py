"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every stage except the
last preserves its input columns, including extra ones. Empty input produces empty output at every stage. Null ids
sort last, and null is treated as a distinct language and a distinct source.

Usage: ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm import byte_bpe
from linkledger.llm.frames import (
    apply_preserving_columns,
    temp_column_name,
    text_or_empty,
)
from linkledger.llm.line_dedup import remove_repeated_lines
from linkledger.llm.mixing import mix_sources
from linkledger.llm.quality import score_quality
from linkledger.llm.queries import BYTE_RANKS, load_documents, resolve_tokenizer_path
from linkledger.llm.simhash import drop_near_duplicates
from linkledger.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return apply_preserving_columns(docs, lambda df: score_quality(df).where("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, update ``n_chars`` and drop documents left blank.

    Texts with no removed lines pass through unchanged, including null and empty ones. Duplicate rows get the same
    result.
    """

    def remove_duplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed_lines") == 0
        df = remove_repeated_lines(df).where(is_unchanged | F.col("text").rlike(r"\S"))
        return df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )

    return apply_preserving_columns(docs, remove_duplicate_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their original ``doc_id``.
    """
    return apply_preserving_columns(docs, mix_sources)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``. Null and empty texts produce no tokens.

    ``lossless`` indicates whether decoding the ids reproduces the text, which holds unless the text is invalid
    UTF-8. All rows are returned, including duplicates.
    """
    decoded_col = temp_column_name()
    encoded_df = byte_bpe.encode(
        docs, resolve_tokenizer_path(BYTE_RANKS), decode_into=decoded_col
    )
    return encoded_df.withColumn(
        "lossless", F.col(decoded_col) == text_or_empty()
    ).drop("text", decoded_col)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a dataset folder, and write the tokenized corpus."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("linkledger corpus"), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
