"""Tests for PII span detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np

from linkledger.llm import queries
from linkledger.llm.pii import (
    extract_candidate_spans,
    find_personal_data,
    fit_span_model,
)
from linkledger.llm.weak_labels import estimate_reliabilities
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def collect_detected_spans(df, base: bool) -> list[tuple]:
    return [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.base == base])
        for row in df.collect()
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"ab_@@..--+ ()\n😀é09", "x@y.z", "1.2", "255", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000001.2.3.0255", *fuzz_texts], 100
        ),
    ]
    result_df = find_personal_data(with_conflicting_columns(create_df(spark, rows)))
    assert_same_rows(
        collect_detected_spans(result_df, base=True),
        [(doc_id, find_base_spans(text)) for doc_id, text in rows],
    )


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    n = 200_000
    rows = enumerate(
        [
            "x" * n + "@",
            "1" * n,
            "1 " * n,
            "a@b" + ".c" * n,
            "Aa " * n,
            "+1" + " " * n,
            "a@b.c " * 20_000,
        ]
    )
    spans_by_doc = dict(
        collect_detected_spans(
            find_personal_data(create_df(spark, list(rows))), base=True
        )
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(7)] == [
        0,
        0,
        0,
        1,
        0,
        0,
        20_000,
    ]
    assert spans_by_doc[6][-1] == ("email", 119_994, 119_999)


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, list[tuple]]]:
    """Generate (text, spans) pairs with one injected phrase per text; spans is empty unless the phrase is PII."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        given_name = rng.choice(["Maria", "John", "Sophie", "Klaus"])
        rare_name = rng.choice(["Zorvan", "Quilla", "Tavik"])
        surname = rng.choice(["Brandolf", "Okonedo-Vale", "Müllner"])
        n = rng.randint(1000, 9999)
        context, phrase, kind = rng.choice(
            [
                ("we met", f"{given_name} {surname}", "name"),
                ("ask Dr.", f"{given_name} {surname}", "name"),
                ("ask Mrs", f"{rare_name} {surname}", "name"),
                ("call us at", f"030 555{n}", "phone"),
                ("or", f"(212) 555-{n}", "phone"),
                ("phone:", f"212-555-{n}", "phone"),
                ("SSN", f"078-05-{n}", "national_id"),
                ("pay to", "GB82 WEST 1234 5698 7654 32", "iban"),
                ("she lives at", f"{n} Maple Street", "address"),
                ("write to", f"{rare_name.lower()} [at] example [dot] org", "email"),
                ("token =", f"{rng.getrandbits(160):040x}", "credential"),
                ("commit", f"{rng.getrandbits(160):040x}", None),
                ("and", f"{rng.getrandbits(160):040x}", None),
                ("see", f"The {surname}", None),
                ("visit", f"{given_name} Hospital", None),
                ("buy", "Turbo Widget", None),
                ("order", f"12-{n}-77", None),
                ("on", f"2024-05-{n % 18 + 10}", None),
                ("serial", f"900-00-{n}", None),
                ("all", f"{n} Famous Quotes", None),
            ]
        )
        prefix = f"{generate_prose(seed + i, 20)} {context} "
        spans = [(kind, len(prefix), len(prefix) + len(phrase))] if kind else []
        examples.append((f"{prefix}{phrase}, {generate_prose(-i, 20)}", spans))
    return examples


def test_model_detects_spans_in_held_out_texts(spark):
    training = generate_labelled_texts(0, 600)
    held_out = generate_labelled_texts(1000, 300)
    model = fit_span_model(
        extract_candidate_spans(
            create_df(spark, [(n, text) for n, (text, _) in enumerate(training)])
        )
    )
    result_df = find_personal_data(
        create_df(spark, [(n, text) for n, (text, _) in enumerate(held_out)]), model
    )
    n_correct = sum(
        spans == held_out[doc_id][1]
        for doc_id, spans in collect_detected_spans(result_df, base=False)
    )
    assert n_correct >= 0.95 * len(held_out)


def test_model_adds_no_spans_inside_base_spans(spark):
    result_df = find_personal_data(
        create_df(spark, [(1, "call +1 (212) 555-0100 or (212) 555-0101")])
    )
    assert collect_detected_spans(result_df, base=True) == [(1, [("phone", 5, 22)])]
    assert collect_detected_spans(result_df, base=False) == [(1, [("phone", 26, 40)])]
    assert find_personal_data(create_df(spark, [])).collect() == []


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = rng.choice([-1, 1], (100_000, 1))
    votes = np.where(
        rng.random((100_000, 3)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, _ = estimate_reliabilities(
        patterns, counts, np.full(len(patterns), np.nan)
    )
    assert np.abs(reliabilities - true_reliabilities).max() < 0.02


def test_query_matches_reference_on_sample_data_without_false_positives(spark, samples):
    data_dir, expected = str(samples / "sf0.01"), []
    for doc_id, text in collect_sorted_rows(
        queries.load_documents(spark, data_dir), "doc_id", "text"
    ):
        spans = find_base_spans(text)
        credential_spans = [
            ("credential", *match.span(1))
            for match in re.finditer('token = "([0-9a-f]{40})"', text)
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(listed(spans).encode()).hexdigest(),
                listed(spans + credential_spans),
            )
        )
    assert_same_rows(queries.personal_data(spark, data_dir), expected)
