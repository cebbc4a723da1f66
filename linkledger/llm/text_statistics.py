"""Character, word and line statistics, computed for a chunk of texts at a time."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHARACTER_CLASSES = (
    "space",
    "lower",
    "upper",
    "digit",
    "stop",
    "punctuation",
    "markup",
    "symbol",
    "other",
)

# Character class by Unicode category prefix. Caseless letters and marks count as lowercase.
_CATEGORY_TO_CLASS = dict(
    Lu="upper", Lt="upper", L="lower", M="lower", N="digit", P="punctuation", S="symbol"
)
# Overrides for characters whose class is not determined by their Unicode category.
_EXPLICIT_CLASS_CHARS = {"space": " \t\n\v\f\r", "stop": ".,", "markup": "#*$%&|<>"}
# Sentence punctuation to strip from both ends of a word.
_WORD_STRIP_CHARS = ".,;:!?¡¿\"'()“”‘’«»„"


@cache
def _build_char_class_table() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            _CATEGORY_TO_CLASS.get(category)
            or _CATEGORY_TO_CLASS.get(category[0], "other")
        )

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for class_name, characters in _EXPLICIT_CLASS_CHARS.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(class_name)
    return table


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer code."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


class TextStatistics:
    """Statistics for non-null ``texts``, with one array entry per text. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.values, "")
        words = word_lists.values.filter(is_word).dictionary_encode()
        self._spellings = words.dictionary
        self._spelling_of_word = words.indices.to_numpy()
        self.text_of_word = word_lists.value_parent_indices().filter(is_word).to_numpy()
        self.n_words = np.bincount(self.text_of_word, minlength=len(texts))

    @cached_property
    def class_counts(self) -> np.ndarray:
        """The number of code points per text in each of the ``CHARACTER_CLASSES``."""
        table = _build_char_class_table()
        counts = np.zeros((len(self._texts), len(CHARACTER_CLASSES)), np.int64)
        for row, text in enumerate(self._texts.to_pylist()):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            counts[row] = np.bincount(
                table.take(code_points), minlength=len(CHARACTER_CLASSES)
            )
        return counts

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line of the same text."""
        texts = self._texts.cast(pa.large_binary()).to_pylist()
        lines_per_text = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return np.fromiter(
            (len(lines) - len(set(lines)) for lines in lines_per_text), np.int64
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by a trigram that occurs more than once in the same text."""
        word_ids = self._spelling_of_word
        text_ids = self.text_of_word
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        ngram_ids = text_ids[starts]
        for offset in range(3):
            # An n-gram can only repeat if its prefix does, so each additional word prunes the candidates.
            ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[starts[:, None] + np.arange(3)] = True
        return np.bincount(text_ids[is_covered], minlength=len(self._texts))

    @cached_property
    def terms(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct terms (lowercased words, surrounding punctuation stripped) and each word's term index."""
        terms = (
            pc.utf8_lower(pc.utf8_trim(self._spellings, _WORD_STRIP_CHARS))
            .cast(pa.string())
            .dictionary_encode()
        )
        return terms.dictionary, terms.indices.to_numpy()[self._spelling_of_word]
