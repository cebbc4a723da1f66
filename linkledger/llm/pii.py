"""Detect PII with weak supervision. All text and span processing uses built-in Spark functions.

1. Patterns extract candidate spans, and a regex, a gazetteer and a context labeler vote on each.
2. Expectation-maximisation uses labeler agreement to estimate each labeler's reliability per pattern, and from
   that the probability that each candidate is PII.
3. A logistic classifier is trained on these soft labels, using the votes and the span's context as features, and
   makes the final prediction.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are *base* spans. They
are always kept and malformed ones are always dropped; the model adds spans that patterns alone cannot confirm.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.frames import text_or_empty
from linkledger.llm.pii_labelers import SPAN_FINDERS, KINDS, LABELERS
from linkledger.llm.weak_labels import estimate_reliabilities, fit_classifier
from linkledger.session import materialize

_CONTEXT_CHARS = 48
_EXTRA_FEATURES = ("is_long", "after_label", "opens_sentence", "ends_clause")
FEATURES = (*LABELERS, *_EXTRA_FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """Per-finder parameters: the reliabilities of the ``LABELERS``, and a bias followed by the ``FEATURES`` weights."""

    reliabilities: list[list[float]]
    weights: list[list[float]]

    def confidence(self) -> Column:
        """Return the probability that a row from :func:`extract_candidate_spans` is PII."""
        weights = _lookup_by_finder(self.weights)
        logit = reduce(
            add,
            (weights[i] * F.col(name) for i, name in enumerate(FEATURES, 1)),
            weights[0],
        )
        return 1 / (1 + F.exp(-logit))


def _lookup_by_finder(values: list) -> Column:
    return F.get(F.lit(values), "finder")


def _find_matches_with_context(finder_idx: int, text: Column) -> Column:
    """Return a finder's matches in order, each with context from the gaps between it and the adjacent matches."""
    pattern = SPAN_FINDERS[finder_idx].pattern

    def attach_context(search_result: Column) -> Column:
        return F.transform(
            search_result["matches"],
            lambda match, i: F.struct(
                F.lit(finder_idx).alias("finder"),
                i.alias("ordinal"),
                match.alias("match"),
                F.length(search_result["gaps"][i]).alias("gap"),
                F.right(search_result["gaps"][i], F.lit(_CONTEXT_CHARS)).alias(
                    "before"
                ),
                F.left(search_result["gaps"][i + 1], F.lit(1)).alias("after"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    search_result = F.struct(matches.alias("matches"), gaps.alias("gaps"))
    # A single-element array binds the struct to a lambda variable, so the regex is not re-evaluated for every match.
    return F.transform(F.array(search_result), attach_context)[0]


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each candidate span's ``FEATURES``, with a row of nulls for texts with none.

    ``row`` identifies the input row. The table does not contain the PII values themselves.
    """
    hints = list(dict.fromkeys(finder.hint for finder in SPAN_FINDERS))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
        F.array(*(text_or_empty().rlike(hint) for hint in hints)).alias("hints"),
    )
    finder_matches = [
        F.when(
            F.col("hints")[hints.index(finder.hint)],
            _find_matches_with_context(i, F.col("text")),
        )
        for i, finder in enumerate(SPAN_FINDERS)
    ]
    matches = texts.select(
        "row",
        "doc_id",
        F.inline_outer(F.flatten(F.array_compact(F.array(*finder_matches)))),
    )
    match, before = F.col("match"), F.col("before")
    votes = [
        F.when(F.col("finder") == i, finder.votes(match, before))
        for i, finder in enumerate(SPAN_FINDERS)
    ]
    extra_features = {
        "is_long": F.length(match) > 12,
        "after_label": before.rlike(r"[:=] *\z"),
        "opens_sentence": before.rlike(r"(?:^|[.!?\n])\s*\z"),
        "ends_clause": F.col("after") != " ",
    }
    with_votes = matches.withColumns(
        {"length": F.length(match), "votes": F.coalesce(*votes)}
    )
    feature_cols = (
        extra_features[name].cast("int").alias(name) for name in _EXTRA_FEATURES
    )
    return materialize(
        with_votes.select(
            "row",
            "doc_id",
            "finder",
            "ordinal",
            "gap",
            "length",
            "votes.*",
            *feature_cols
        )
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit a model on the output of :func:`extract_candidate_spans`.

    Only counts are collected to the driver: at most 432 feature combinations per finder.
    """
    feature_counts = (
        candidates.where("finder IS NOT NULL")
        .groupBy("finder", *FEATURES)
        .count()
        .collect()
    )
    table = np.array(sorted(feature_counts), float).reshape(-1, len(FEATURES) + 2)
    model = SpanModel([], [])
    for i, finder in enumerate(SPAN_FINDERS):
        rows = table[table[:, 0] == i]
        features, counts = rows[:, 1:-1], rows[:, -1]
        votes = features[:, : len(LABELERS)]
        # A span with no positive votes is a negative example.
        known_labels = (
            (votes[:, 0] > 0).astype(float)
            if finder.base
            else np.where((votes > 0).any(axis=1), np.nan, 0)
        )
        reliabilities, soft_labels = estimate_reliabilities(votes, counts, known_labels)
        model.reliabilities.append(reliabilities.tolist())
        model.weights.append(
            fit_classifier(
                np.insert(features, 0, 1, axis=1), counts, soft_labels
            ).tolist()
        )
    return model


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_confidence: float = 0.6
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, with spans sorted by start, then in ``KINDS`` order.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``base`` and ``confidence``. A
    model-predicted span is included if it meets ``min_confidence`` and overlaps no base span. If no ``model``
    from :func:`fit_span_model` is given, one is fitted on ``docs``.

    A null or empty text has no spans. Rows with null ids and duplicate rows each produce an output row. Other
    columns are ignored.
    """
    candidates = extract_candidate_spans(docs)
    model = model or fit_span_model(candidates)
    is_base_finder = _lookup_by_finder([finder.base for finder in SPAN_FINDERS])
    start = F.col("start")
    end = F.col("end")
    base = F.col("base")
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "finder").orderBy("ordinal")
    )
    spans = candidates.repartition("row").select(
        "row",
        "doc_id",
        (end_offset - F.col("length")).alias("start"),
        _lookup_by_finder([KINDS.index(finder.kind) for finder in SPAN_FINDERS]).alias(
            "kind"
        ),
        end_offset.alias("end"),
        (is_base_finder & (F.col("regex") > 0)).alias("base"),
        F.when(~is_base_finder, model.confidence())
        .when(F.col("regex") > 0, 1.0)
        .alias("confidence"),
    )

    doc_window = Window.partitionBy("row")
    prev_base_end = F.max(F.when(base, end)).over(doc_window.orderBy(start))
    next_base_start = F.min(F.when(base, start)).over(doc_window.orderBy(start.desc()))
    no_base_overlap = F.coalesce(prev_base_end <= start, F.lit(True)) & F.coalesce(
        next_base_start >= end, F.lit(True)
    )
    flagged = spans.withColumn(
        "stays", base | (no_base_overlap & (F.col("confidence") >= min_confidence))
    )

    accepted_span = F.when(
        F.col("stays"), F.struct("start", "kind", "end", "base", "confidence")
    )
    sorted_spans = F.sort_array(F.collect_list(accepted_span))
    labeled_spans = F.transform(
        sorted_spans,
        lambda span: span.withField("kind", F.lit(list(KINDS))[span["kind"]]),
    )
    return (
        flagged.groupBy("row", "doc_id").agg(labeled_spans.alias("spans")).drop("row")
    )
