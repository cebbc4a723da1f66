"""Score document quality using count-based heuristics and divergence from a per-language reference distribution.

A language's *reference* consists of two histograms computed over all its prose documents: one of character
classes and one of its most common words. Words are binned by frequency rank (1, 2, 3-4, 5-8 and so on, plus a
bin for all other words). By Zipf's law the bins have similar mass, so even a short text populates them.

A document is rejected if either histogram's Jensen-Shannon distance from the reference exceeds a threshold.
Short texts have more sampling noise, so their threshold is higher, and very short texts get no distance.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.frames import temp_column_name, text_or_empty, join_lookup
from linkledger.llm.tasks import map_chunks, with_arrow_columns
from linkledger.llm.text_statistics import CHARACTER_CLASSES, TextStatistics
from linkledger.session import materialize

NUM_COMMON_WORDS = 64

_RANK_TO_BIN = np.array([rank.bit_length() for rank in range(NUM_COMMON_WORDS)])
_OTHER_WORDS_BIN = _RANK_TO_BIN[-1] + 1
_SPACE = CHARACTER_CLASSES.index("space")
_MARKUP = CHARACTER_CLASSES.index("markup")
_SCORES_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, class_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances use base-2 logarithms, so they range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.33
    # Multiple of the divergence expected from sampling noise at the text's length, added to each squared threshold.
    chance_allowance: float = 2.0
    # A language with fewer words than this has no reference, and only the base rules apply to it.
    min_reference_words: int = 2000

    def base_failed(self, stats: TextStatistics) -> np.ndarray:
        """Return a boolean mask of the texts that are too short or too repetitive."""
        too_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | too_repetitive

    def is_prose(self, stats: TextStatistics) -> np.ndarray:
        """Return a boolean mask of the texts eligible for a reference.

        These pass the base rules and have at most one markup symbol per ten words.
        """
        return ~self.base_failed(stats) & (
            10 * stats.class_counts[:, _MARKUP] <= stats.n_words
        )


DEFAULT_RULES = QualityRules()


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance of each row of ``counts`` from the ``reference`` histogram. Neither may be all zeros."""
    p = counts / counts.sum(axis=1, keepdims=True)
    q = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _text_and_language() -> list[Column]:
    return [
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.col("lang").cast("string"),
    ]


def _count_language_statistics(
    texts: pa.Array, languages: pa.Array, rules: QualityRules
) -> dict:
    """Return a chunk's per-language counts: one row per alphabetic word and character class, plus a word total."""
    stats = TextStatistics(texts)
    languages = languages.dictionary_encode("encode")
    terms, term_ids = stats.terms
    is_alphabetic = pc.match_substring_regex(terms, r"^[\pL\pM]+$").to_numpy(
        zero_copy_only=False
    )
    is_prose, batches = rules.is_prose(stats), []
    for language_id, language in enumerate(languages.dictionary):
        row_mask = is_prose & (languages.indices.to_numpy() == language_id)
        term_counts = np.bincount(
            term_ids[row_mask[stats.text_of_word]], minlength=len(terms)
        )
        observed_term_ids = np.flatnonzero(term_counts * is_alphabetic)
        for kind, items, item_counts in (
            ("word", terms.take(observed_term_ids), term_counts[observed_term_ids]),
            ("class", CHARACTER_CLASSES, stats.class_counts[row_mask].sum(axis=0)),
            ("total", ["words"], [term_counts.sum()]),
        ):
            key_columns = {
                "lang": pa.repeat(language, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            batches.append(
                pa.record_batch(key_columns | {"item": items, "count": item_counts})
            )
    combined_batch = pa.concat_batches(batches)
    return dict(zip(combined_batch.column_names, combined_batch.columns, strict=True))


def build_language_references(
    docs_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ``lang`` with its ``n_words``, ``class_counts``, ``common_words`` and ``word_counts``.

    Word counts are exact and are pre-aggregated per chunk and per task before the shuffle. Frequency ties are
    broken lexicographically.
    """
    schema = "lang string, kind string, item string, count long"
    chunk_counts_df = map_chunks(
        docs_df.select(_text_and_language()),
        partial(_count_language_statistics, rules=rules),
        schema,
    )
    counts_df = chunk_counts_df.groupBy("lang", "kind", "item").agg(
        F.sum("count").alias("count")
    )
    # Spark applies the rank limit before the shuffle, so no single task receives a language's entire vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "item")
    )
    top_items_df = counts_df.withColumn("rank", rank).where(
        F.col("rank") <= NUM_COMMON_WORDS
    )

    def collect_sorted(kind: str, *columns: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("kind") == kind, F.struct(*columns)))
        )

    references_df = top_items_df.groupBy("lang").agg(
        F.sum(F.when(F.col("kind") == "total", F.col("count"))).alias("n_words"),
        F.map_from_entries(collect_sorted("class", "item", "count")).alias("classes"),
        collect_sorted("word", "rank", "item", "count").alias("words"),
    )
    return references_df.where(
        F.col("n_words") >= max(rules.min_reference_words, 1)
    ).select(
        "lang",
        "n_words",
        F.array(*(F.col("classes")[name] for name in CHARACTER_CLASSES)).alias(
            "class_counts"
        ),
        F.col("words.item").alias("common_words"),
        F.col("words.count").alias("word_counts"),
    )


def _word_histograms(
    stats: TextStatistics, row_mask: np.ndarray, reference: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return word counts binned by reference rank, for the rows in ``row_mask`` and for the reference itself."""
    terms, term_ids = stats.terms
    ranks = pc.index_in(
        terms, value_set=pa.array(reference["common_words"], pa.string())
    )
    term_bins = np.append(_RANK_TO_BIN, _OTHER_WORDS_BIN)[
        ranks.fill_null(NUM_COMMON_WORDS).to_numpy()
    ]
    word_mask = row_mask[stats.text_of_word]
    n_bins = _OTHER_WORDS_BIN + 1
    flat_indices = (
        stats.text_of_word[word_mask] * n_bins + term_bins[term_ids[word_mask]]
    )
    counts = np.bincount(flat_indices, minlength=len(row_mask) * n_bins).reshape(
        -1, n_bins
    )
    reference_counts = np.bincount(
        _RANK_TO_BIN[: len(reference["word_counts"])], reference["word_counts"], n_bins
    )
    reference_counts[_OTHER_WORDS_BIN] = reference["n_words"] - reference_counts.sum()
    return counts[row_mask], reference_counts


def _score_batch(
    texts: pa.Array, languages: pa.Array, references: pa.Array, rules: QualityRules
) -> dict:
    stats = TextStatistics(texts)
    language_ids = languages.dictionary_encode("encode").indices.to_numpy()
    class_counts = stats.class_counts
    base_failed = rules.base_failed(stats)
    is_scorable = (
        stats.n_words >= max(rules.min_words, 1)
    ) & references.is_valid().to_numpy(zero_copy_only=False)
    keep_mask = ~base_failed
    class_distance = np.zeros(len(texts))
    word_distance = np.zeros(len(texts))
    for language_id in np.unique(language_ids[is_scorable]):
        row_mask = is_scorable & (language_ids == language_id)
        reference = references[row_mask.argmax()].as_py()
        for distance, threshold, (counts, reference_counts) in (
            (
                class_distance,
                rules.max_class_distance,
                (class_counts[row_mask], np.array(reference["class_counts"])),
            ),
            (
                word_distance,
                rules.max_word_distance,
                _word_histograms(stats, row_mask, reference),
            ),
        ):
            distance[row_mask] = jensen_shannon_distance(counts, reference_counts)
            # Characters within a word are not independent, so the word count is the sample size for both histograms.
            expected_divergence = (len(reference_counts) - 1) / (
                8 * np.log(2) * stats.n_words[row_mask]
            )
            keep_mask[row_mask] &= (
                distance[row_mask] ** 2
                <= threshold**2 + rules.chance_allowance * expected_divergence
            )
    return {
        "n_words": stats.n_words,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, _SPACE],
        "n_symbols": class_counts[:, _MARKUP],
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": base_failed,
        "kept": keep_mask,
        "class_distance": pa.array(class_distance, mask=~is_scorable),
        "word_distance": pa.array(word_distance, mask=~is_scorable),
    }


def score_quality(
    docs_df: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Add quality counts, distances and filter flags to ``docs_df``, which must have ``text`` and ``lang`` columns.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags texts that are too short or repetitive, and ``kept`` flags those that
    pass the base rules and both distance thresholds. ``references`` can be built from a trusted corpus with
    :func:`build_language_references`; by default they are computed from ``docs_df``.

    A null or empty text has no words and fails. A null ``lang`` is treated as a separate language.
    ``class_distance`` and ``word_distance`` are null for short texts and for languages without a reference. IDs
    are ignored, and duplicate rows are each counted and get the same result.
    """
    reference_col = temp_column_name()
    references = materialize(
        build_language_references(docs_df, rules) if references is None else references
    )
    joined_df = join_lookup(docs_df, references, "lang", reference_col, "left")
    return with_arrow_columns(
        joined_df,
        partial(_score_batch, rules=rules),
        [*_text_and_language(), F.col(reference_col)],
        _SCORES_SCHEMA,
    ).drop(reference_col)
