"""Queries that run the corpus operators with production settings, given a session and a directory of Parquet tables.

Queries that write files use a new scratch directory on the cluster's shared storage and return the data read back.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm import byte_bpe
from linkledger.llm.exact_dedup import exact_duplicates
from linkledger.llm.line_dedup import remove_repeated_lines
from linkledger.llm.mixing import mix_sources
from linkledger.llm.pii import find_personal_data
from linkledger.llm.quality import score_quality
from linkledger.llm.simhash import find_near_duplicates
from linkledger.llm.token_files import read_token_files, write_token_files
from linkledger.llm.warc import read_archives, write_archives
from linkledger.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 1


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return f"{folder}/{filename}"


def load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        load_documents(spark, sf_dir),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the web pages as WARC files, read them back, and return each page's record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), output_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
        "length",
    ]
    return read_archives(spark, output_dir).select(*columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        load_documents(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the record retained by exact deduplication, which is the one with the largest ID."""
    return exact_duplicates(load_documents(spark, sf_dir), keep="largest")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.base & (span.kind == kind)))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(load_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from its language reference, and filter flags."""
    return score_quality(
        load_documents(spark, sf_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, and return each document's remaining text and removed runs."""
    return remove_repeated_lines(load_documents(spark, sf_dir).select("doc_id", "text"))


def byte_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded text."""
    docs_df = load_documents(spark, sf_dir).select("doc_id", "text")
    encoded_df = byte_bpe.encode(
        docs_df,
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
        packed=True,
        decode_into="decoded",
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its character count."""
    return mix_sources(load_documents(spark, sf_dir))
