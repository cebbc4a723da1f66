"""Write a corpus as token ids in compact binary files, and read them back.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so that most fit in one byte.
The ranks are encoded with :mod:`~linkledger.llm.stream_vbyte`. Folder layout::

    ranks.u32       the token id for each rank, as little-endian unsigned 32-bit integers
    NNNNN.control   the shard's control bytes
    NNNNN.data      the shard's data bytes
    NNNNN.index     one INDEX_ENTRY_DTYPE record per document, in ascending doc_id order
    manifest/       JSON Lines: each shard with its size and global token offset

Each document is padded with rank 0 to a control byte boundary, so it can be decoded independently.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm import stream_vbyte
from linkledger.llm.pieces import token_id_dtype
from linkledger.llm.shards import Ranges, repartition_by_file
from linkledger.llm.storage import (
    new_file,
    open_file,
    publish_manifest,
    read_bytes,
    read_manifest,
    require_unpublished,
    write_bytes,
)
from linkledger.llm.stream_vbyte import GROUP_SIZE
from linkledger.llm.tasks import (
    iter_chunk_slices,
    map_partitions,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
    with_arrow_columns,
)
from linkledger.llm.tokenization import tokenize
from linkledger.session import new_scratch_path

INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

_SHARD_SCHEMA = "shard int, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"
_ENTRY_BATCH_SIZE = 1 << 16
_TOKEN_BATCH_SIZE = 1 << 18
# Packed ids have few long repeats, so neither dictionary encoding nor a higher compression level pays off.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_count: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["token_ids"]):
            counts += np.bincount(
                unpack_binary(batch["token_ids"][chunk], token_id_dtype(id_count))[0],
                minlength=id_count,
            )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def _ids_by_frequency(tokens_df: DataFrame, id_count: int) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by id. Collects at most one row per id."""
    partial_counts_df = map_partitions(
        tokens_df.select("token_ids"),
        partial(_count_ids, id_count=id_count),
        "id long, count long",
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _encode_token_ids(token_ids: pa.Array, rank_of: np.ndarray) -> dict:
    ids, offsets = unpack_binary(token_ids, token_id_dtype(len(rank_of)))
    padding = -np.diff(offsets) % GROUP_SIZE
    control, data = stream_vbyte.encode(
        np.insert(rank_of.take(ids), np.repeat(offsets[1:], padding), 0)
    )
    group_offsets = (offsets + sizes_to_offsets(padding)) // GROUP_SIZE
    return {
        "control": pack_binary(control, group_offsets),
        "data": pack_binary(
            data,
            sizes_to_offsets(stream_vbyte.count_data_bytes(control))[group_offsets],
        ),
    }


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = first_batch["shard"][0].as_py()
    n_documents = 0
    n_tokens = 0
    stem = f"{folder}/{shard:05d}"
    with new_file(f"{stem}.control") as control_file, new_file(
        f"{stem}.data"
    ) as data_file, new_file(f"{stem}.index") as index_file:
        for batch in chain([first_batch], batches):
            entries = np.empty(len(batch), INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["has_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            entries["n_tokens"], entries["data_bytes"] = batch[
                "n_tokens"
            ], pc.binary_length(batch["data"])
            index_file.write(entries.tobytes())
            control_file.write(unpack_binary(batch["control"])[0])
            data_file.write(unpack_binary(batch["data"])[0])
            n_documents += len(batch)
            n_tokens += int(entries["n_tokens"].sum())
    yield pa.record_batch(
        {
            "shard": np.int32([shard]),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, write them sorted by ``doc_id`` and return the manifest.

    Each text is tokenized once, and only its encoded bytes are shuffled. See
    :func:`~linkledger.llm.tokenization.tokenize` for ``by_word``.

    A null or empty text produces only ``end_id``. Rows are not deduplicated: null ids sort first, and rows with
    the same id are ordered by a hash of their tokens. Other columns are ignored. Empty input produces a manifest
    with no shards.
    """
    require_unpublished(folder)
    spark = docs_df.sparkSession
    tokens_df, id_count = tokenize(
        docs_df.select(F.col("doc_id").cast("long"), "text"),
        tokenizer_path,
        end_id,
        by_word,
    )
    tokens_df = tokens_df.select(
        "doc_id", F.xxhash64("token_ids").alias("tie"), "n_tokens", "token_ids"
    )
    staging_path = new_scratch_path(spark, "tokens")
    tokens_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(staging_path)
    tokens_df = spark.read.schema(tokens_df.schema).parquet(staging_path)

    rank_to_id = _ids_by_frequency(tokens_df, id_count)
    write_bytes(f"{folder}/ranks.u32", rank_to_id.tobytes())
    encode_fn = partial(
        _encode_token_ids, rank_of=np.argsort(rank_to_id).astype(np.uint32)
    )
    encoded_df = with_arrow_columns(
        tokens_df, encode_fn, [F.col("token_ids")], "control binary, data binary"
    ).drop("token_ids")

    sorted_df = Ranges.of(
        tokens_df, ["doc_id", "tie"], F.col("n_tokens"), shard_tokens
    ).sort(encoded_df)
    shards_df = map_partitions(
        sorted_df, partial(_write_shard, folder=folder), _SHARD_SCHEMA
    )
    # The unpartitioned window is safe: there is one row per shard, and at most MAX_SHARDS shards.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    publish_manifest(shards_df.withColumn("start", start_offset), folder)
    return read_manifest(spark, folder, _MANIFEST_SCHEMA)


def _iter_index_blocks(index_file: pa.NativeFile) -> Iterator[np.ndarray]:
    """Yield a shard's index entries in blocks with few enough tokens to decode at once."""
    while content := index_file.read(_ENTRY_BATCH_SIZE * INDEX_ENTRY_DTYPE.itemsize):
        entries = np.frombuffer(content, INDEX_ENTRY_DTYPE)
        block_ids = sizes_to_offsets(entries["n_tokens"])[:-1] // _TOKEN_BATCH_SIZE
        yield from np.split(entries, np.flatnonzero(np.diff(block_ids)) + 1)


def _read_shard(
    folder: str, shard: dict, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{shard['shard']:05d}"
    start_offset = shard["start"]
    with open_file(f"{stem}.control") as control_file, open_file(
        f"{stem}.data"
    ) as data_file:
        with open_file(f"{stem}.index") as index_file:
            for entries in _iter_index_blocks(index_file):
                sizes = entries["n_tokens"].astype(np.int64)
                offsets, padding = sizes_to_offsets(sizes), -sizes % GROUP_SIZE
                ranks = stream_vbyte.decode(
                    np.frombuffer(
                        control_file.read((sizes + padding).sum() // GROUP_SIZE),
                        np.uint8,
                    ),
                    np.frombuffer(
                        data_file.read(entries["data_bytes"].sum()), np.uint8
                    ),
                )
                ranks = np.delete(
                    ranks, np.repeat(offsets[1:], padding) + np.arange(padding.sum())
                )
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                columns = [
                    doc_ids,
                    start_offset + offsets[:-1],
                    sizes,
                    pack_binary(rank_to_id.take(ranks), offsets),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                )
                start_offset += offsets[-1]
    if start_offset != shard["start"] + shard["n_tokens"]:
        raise ValueError(
            f"{stem}.index does not hold the {shard['n_tokens']} tokens that the manifest lists."
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the original tokenizer ids as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_to_id = np.frombuffer(read_bytes(f"{folder}/ranks.u32"), "<u4")
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard, rank_to_id)

    shards_df = repartition_by_file(read_manifest(spark, folder, _MANIFEST_SCHEMA))
    return map_partitions(
        shards_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
