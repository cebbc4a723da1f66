"""Remove runs of lines that occur earlier in the corpus, detected by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of every window as a fingerprint. Here a
window is a minimal span of lines that meets the removal threshold, so every removable run is covered by windows,
and its duplicates are guaranteed to select the same fingerprints.

1. Select the fingerprints, each with its position and the hashes of the surrounding lines.
2. Drop fingerprints that occur only once, which is most of them.
3. Join each position to the earliest one with the same fingerprint and window. One match per position is
   enough, which avoids a quadratic number of pairs for lines shared by many documents.
4. Extend each match in both directions while the lines are equal. Matches from neighbouring fingerprints are
   adjacent or overlap, so together they cover a run of any length.
5. Remove the matched lines from the later document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linkledger.llm.frames import (
    KEY_TYPE,
    document_key,
    join_skewed_groups,
    temp_column_name,
    text_or_empty,
)
from linkledger.llm.tasks import map_chunks, sizes_to_offsets, with_arrow_columns
from linkledger.session import materialize

_POSITIONS_SCHEMA = "line long, fingerprint long, around array<long>, windows array<struct<start: long, length: long>>"
_REMOVED_RUNS_TYPE = pa.list_(
    pa.struct({"first_line": pa.int64(), "last_line": pa.int64()})
)


def _minimal_windows(
    word_counts: np.ndarray,
    doc_start: np.ndarray,
    doc_end: np.ndarray,
    min_lines: int,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the shortest windows meeting either threshold that start or end at each line."""
    line_idx = np.arange(len(word_counts))
    word_offsets = sizes_to_offsets(word_counts)
    stop = np.minimum(
        line_idx + min_lines,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
    )
    start = np.maximum(
        line_idx + 1 - min_lines,
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, side="right") - 1,
    )
    starts = np.concatenate([line_idx[stop <= doc_end], start[start >= doc_start]])
    stops = np.concatenate([stop[stop <= doc_end], line_idx[start >= doc_start] + 1])
    return np.divmod(
        np.unique(starts * (min_lines + 1) + stops - starts), min_lines + 1
    )


def _winnow(texts: pa.Array, keys: pa.Array, min_lines: int, min_words: int) -> dict:
    """Return each fingerprint line with its context hashes (``around``) and the ``windows`` in them that selected it."""
    lines_per_doc = [
        list(filter(None, map(bytes.strip, text.split(b"\n"))))
        for text in texts.to_pylist()
    ]
    lines = [line for doc_lines in lines_per_doc for line in doc_lines]
    hashes = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64).view(np.int64)
    word_counts = np.fromiter(
        (len(line.split(None, min_words)) for line in lines), np.int64
    )
    line_counts = np.fromiter(map(len, lines_per_doc), np.int64)
    doc_idx = np.repeat(np.arange(len(line_counts)), line_counts)
    offsets = sizes_to_offsets(line_counts)
    doc_start = offsets[doc_idx]
    doc_end = offsets[doc_idx + 1]

    starts, lengths = _minimal_windows(
        word_counts, doc_start, doc_end, min_lines, min_words
    )
    minima = starts + hashes[
        starts[:, None] + np.minimum(np.arange(min_lines), lengths[:, None] - 1)
    ].argmin(axis=1)
    order, radius = np.argsort(minima), min_lines - 1
    selected, n_windows = np.unique(minima, return_counts=True)
    windows = pa.StructArray.from_arrays(
        [(starts - minima + radius)[order], lengths[order]], ["start", "length"]
    )

    context_idx = selected[:, None] + np.arange(-radius, radius + 1)
    out_of_bounds = (context_idx < doc_start[selected, None]) | (
        context_idx >= doc_end[selected, None]
    )
    context_hashes = pa.array(
        hashes.take(context_idx.ravel(), mode="clip"), mask=out_of_bounds.ravel()
    )
    return {
        "key": keys.take(doc_idx[selected]),
        "line": selected - doc_start[selected],
        "fingerprint": hashes[selected],
        "around": pa.ListArray.from_arrays(
            np.arange(len(selected) + 1) * context_idx.shape[1], context_hashes
        ),
        "windows": pa.ListArray.from_arrays(sizes_to_offsets(n_windows), windows),
    }


def _count_matching_lines(
    left: Column, right: Column, radius: int, direction: int
) -> Column:
    """Count consecutive equal hashes in two arrays, from the center outward in ``direction``. Nulls never match."""
    n_matching = F.lit(radius)
    for step in range(radius, 0, -1):
        idx = radius + direction * step
        n_matching = F.when(left[idx] == right[idx], n_matching).otherwise(step - 1)
    return n_matching


def find_repeated_spans(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the extended matches as a document ``key`` with ``start`` and ``stop`` indices into its non-blank lines."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1.")
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"), document_key().alias("key")
    )
    winnow = partial(_winnow, min_lines=min_lines, min_words=min_words)
    positions = materialize(
        map_chunks(texts, winnow, f"key {KEY_TYPE}, {_POSITIONS_SCHEMA}")
    )

    group_size = F.count("*").alias("group_size")
    position = F.struct("key", "line", "around")
    repeated = materialize(
        positions.groupBy("fingerprint").agg(group_size).where("group_size > 1")
    )
    candidates = join_skewed_groups(positions, repeated, ["fingerprint"]).select(
        "*", F.inline("windows")
    )
    window_hash = F.xxhash64(
        F.slice("around", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    )
    candidates = materialize(
        candidates.select(
            "fingerprint", window_hash.alias("window"), position.alias("place")
        )
    )

    join_keys = ["fingerprint", "window"]
    earliest = (
        candidates.groupBy(*join_keys)
        .agg(F.min("place").alias("earliest"), group_size)
        .where("group_size > 1")
    )
    matches = join_skewed_groups(candidates, materialize(earliest), join_keys).where(
        "place > earliest"
    )
    n_before, n_after = (
        _count_matching_lines(
            F.col("place.around"), F.col("earliest.around"), min_lines - 1, direction
        )
        for direction in (-1, 1)
    )
    line = F.col("place.line")
    return matches.select(
        "place.key",
        (line - n_before).alias("start"),
        (line + n_after + 1).alias("stop"),
    )


def _remove_line_spans(text: bytes, stretches: list[dict]) -> tuple[bytes, list[dict]]:
    """Remove ``stretches`` (sorted spans of non-blank lines) and return the remaining text and the removed runs."""
    lines = text.split(b"\n")
    non_blank_idx = [i for i, line in enumerate(lines) if line.strip()]
    runs = []
    for span in stretches:
        if runs and span["start"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], span["stop"])
        else:
            runs.append([span["start"], span["stop"]])
    kept_lines, cursor = [], 0
    for start, stop in runs:
        kept_lines += lines[cursor : non_blank_idx[start]]
        cursor = non_blank_idx[stop - 1] + 1
    removed_runs = [
        {"first_line": non_blank_idx[start], "last_line": non_blank_idx[stop - 1]}
        for start, stop in runs
    ]
    return b"\n".join(kept_lines + lines[cursor:]), removed_runs


def _remove_spans_batch(texts: pa.Array, stretches: pa.Array, rest: str) -> dict:
    pairs = zip(texts.to_pylist(), stretches.to_pylist(), strict=True)
    cleaned_texts, runs = zip(
        *(
            _remove_line_spans(text, spans) if spans else (None, [])
            for text, spans in pairs
        ),
        strict=True,
    )
    return {
        rest: pa.array(cleaned_texts, pa.binary()),
        "removed_runs": pa.array(runs, _REMOVED_RUNS_TYPE),
    }


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove all but the first occurrence of each run of at least ``min_lines`` lines or ``min_words`` words.

    Occurrences are ordered by document id, then by position in the document. Lines are compared with leading and
    trailing whitespace stripped. Blank lines are ignored when matching and removed only inside a removed run.

    Every row is returned with its updated ``text``, ``removed_runs`` (zero-based first and last line) and
    ``n_removed_lines``. Texts with nothing to remove, including nulls, are unchanged. Null ids sort last, and a
    hash of the text breaks ties between equal ids. Rows with the same id and text are treated as one document
    and get the same result.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    cleaned_col = temp_column_name()
    grouped_spans = find_repeated_spans(docs, min_lines, min_words).groupBy(
        F.col("key").alias(key_col)
    )
    spans_per_doc = grouped_spans.agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(spans_col)
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined = docs.join(
        materialize(spans_per_doc).hint("shuffle_hash"),
        document_key() == F.col(key_col),
        "left",
    )

    text_to_clean = F.when(F.col(spans_col).isNotNull(), text_or_empty().cast("binary"))
    schema = f"{cleaned_col} binary, removed_runs array<struct<first_line: long, last_line: long>>"
    cleaned = with_arrow_columns(
        joined,
        partial(_remove_spans_batch, rest=cleaned_col),
        [text_to_clean, F.col(spans_col)],
        schema,
    )
    run_lengths = F.transform(
        "removed_runs", lambda run: run.last_line - run.first_line + 1
    )
    n_removed = F.aggregate(
        run_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    output_cols = {
        "text": F.coalesce(F.col(cleaned_col).cast("string"), "text"),
        "n_removed_lines": n_removed,
    }
    return cleaned.withColumns(output_cols).drop(key_col, spans_col, cleaned_col)
