"""Tests of column functions against known examples and Python's decimal, json and datetime modules.

The malformed JSON strings are synthetic.
"""

import json
import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkledger import schemas
from linkledger.functions import display, participant, times
from linkledger.functions.json_text import is_json
from linkledger.operators.messages import decode_messages
from linkledger.session import create_local_df
from tests.awkward import RECEIPTS
from tests.builders import create_df, make_message, make_participant
from tests.compare import collect_sorted_rows

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values, data_type) -> list:
    df = create_local_df(
        spark, [(value,) for value in values], schemas.build_schema(value=data_type)
    )
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def evaluate_on_participants(spark, expression, column, values) -> list:
    participants_df = create_df(
        spark,
        schemas.PARTICIPANTS,
        [make_participant(1, **{column: value}) for value in values],
    )
    return participants_df.select(expression).toArrow().column(0).to_pylist()


def exactly_rounded(value: float) -> str:
    return ("-" if value < 0 else "") + str(
        Decimal(abs(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_two_decimals_on_rounding_edge_cases(spark):
    cases = {
        23 / 160 * 100: "14.37",
        350.5 / 4: "87.63",
        2.01 / 2: "1.00",
        0.005: "0.01",
    }
    cases |= {-0.125: "-0.13", 0.999: "1.00", 2.0**70: "1180591620717411303424.00"}
    assert apply_column_function(
        spark, display.two_decimals, cases, schemas.DOUBLE
    ) == list(cases.values())


def test_two_decimals_on_all_percentages_with_small_denominators(spark):
    rates = [
        numerator / denominator * 100
        for denominator in range(1, 201)
        for numerator in range(denominator + 1)
    ]
    assert apply_column_function(
        spark, display.two_decimals, rates, schemas.DOUBLE
    ) == list(map(exactly_rounded, rates))


@few_examples
@given(
    st.lists(
        st.floats(-9e18, 9e18) | st.integers(-(10**9), 10**9).map(lambda n: n / 200),
        min_size=50,
        max_size=50,
    )
)
def test_two_decimals_on_arbitrary_doubles(spark, values):
    assert apply_column_function(
        spark, display.two_decimals, values, schemas.DOUBLE
    ) == list(map(exactly_rounded, values))


@pytest.mark.parametrize(
    ("seconds", "for_link", "for_total"),
    [
        (None, "0s", "00:00:00"),
        ("0", "00:00:00", "00:00:00"),
        ("50.25", "00:00:50.25", "00:00:50"),
        ("3599.9999", "00:59:59.9999", "00:59:59"),
        ("360000", "100:00:00", "04:00:00"),
        ("-0.5", "-00:00:00.5", "23:59:59"),
    ],
)
def test_duration_formatting(spark, seconds, for_link, for_total):
    values = [seconds and Decimal(seconds)]
    assert apply_column_function(
        spark, display.link_duration, values, schemas.SECONDS
    ) == [for_link]
    assert apply_column_function(
        spark, display.total_duration, values, schemas.SECONDS
    ) == [for_total]


@few_examples
@given(st.lists(st.decimals(0, "9999999999.9999", places=4), min_size=20, max_size=20))
def test_formatted_duration_round_trips(spark, values):
    formatted = apply_column_function(
        spark, display.link_duration, values, schemas.SECONDS
    )
    assert (
        apply_column_function(spark, display.read_duration, formatted, schemas.STRING)
        == values
    )


def test_status_matching_ignores_case_and_accents_but_not_spaces(spark):
    cases = {
        "PAID": True,
        "paid": True,
        "PÁID": True,
        "PA\u0301ID": True,
        "PAID ": False,
        "": False,
        None: False,
    }
    assert evaluate_on_participants(
        spark, participant.is_paid(), "status", cases
    ) == list(cases.values())


def test_phones_and_emails_are_normalized(spark):
    phones = {
        "+46 (70) 1-2": "467012",
        "000": None,
        "n/a": None,
        "\u0663": None,
        None: None,
    }
    emails = {" A@B.test ": "a@b.test", "Å@b": "Å@b", "none": None, None: None}
    assert evaluate_on_participants(
        spark, participant.normalized_phone(), "telephone", phones
    ) == list(phones.values())
    assert evaluate_on_participants(
        spark, participant.normalized_email(), "email", emails
    ) == list(emails.values())


def make_malformed_receipts() -> list[str]:
    rng = random.Random(3)
    texts = [text for text in RECEIPTS if text]
    for _ in range(5000):
        text = rng.choice(texts)
        position = rng.randrange(len(text) + 1)
        fragment = rng.choice(
            [*'{}[]",:\\ \t\x0b01.-', "", "", ',"parts":3', '"x":[1],', "null"]
        )
        texts.append(text[:position] + fragment + text[position + rng.randrange(2) :])
    return texts


def reference_parse_receipt(text: str) -> tuple[bool, float]:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return False, 0.0
    parts = value.get("parts") if isinstance(value, dict) else None
    number_match = re.match(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", str(parts)
    )
    return True, float(number_match[0]) if number_match else 0.0


@pytest.mark.parametrize(
    "opening", ["{", '{"deep":[[{"parts":[7]}],{}],'], ids=["shallow", "deep"]
)
def test_receipt_parsing_matches_strict_json_parser(spark, opening):
    texts = [text.replace("{", opening, 1) for text in make_malformed_receipts()]
    valid_flags = apply_column_function(spark, is_json, texts, schemas.STRING)
    parts = evaluate_on_participants(
        spark, participant.receipt_parts(), "report_download_email", texts
    )
    assert [
        row
        for row in zip(texts, valid_flags, parts, strict=True)
        if row[1:] != reference_parse_receipt(row[0])
    ] == []


def test_large_and_deeply_nested_receipts_are_fully_parsed_without_error(spark):
    members = "".join(f'"key{i}":"{"x" * 20}",' for i in range(20_000))
    texts = [
        f'{{{members}"parts":3}}',
        f'{{"list":[],{members}"parts":4}}',
        f'{{{members}"parts":5',
        '{"a":' * 5000,
    ]
    assert evaluate_on_participants(
        spark, participant.receipt_parts(), "report_download_email", texts
    ) == [3, 4, 0, 0]


def test_json_extraction_ignores_depth_and_length_of_other_values(spark):
    fillers = [
        "[" * 5000 + "]" * 5000,
        '{"parts":' * 1500 + "9" + "}" * 1500,
        f"[{'1' * 1100}]",
    ]
    fillers.append(json.dumps({"k" * 60_000: 1}))
    texts = [f'{{"p\\u0061rts":"\\u0032","x":{filler}}}' for filler in fillers]
    assert apply_column_function(spark, is_json, texts, schemas.STRING) == [True] * 4
    assert (
        evaluate_on_participants(
            spark, participant.receipt_parts(), "report_download_email", texts
        )
        == [2] * 4
    )

    view_fields = '"campaign_id":5,"created":"2025-02-01 12:00:00"'
    payloads = [
        f'{{"{key}":{value},{view_fields}}}'
        for key in ("x", "campaign_id")
        for value in [*fillers, '{"a":1,"a":2}']
    ]
    messages_df = create_df(
        spark,
        schemas.VIEW_MESSAGES,
        [make_message(*indexed_payload) for indexed_payload in enumerate(payloads)],
    )
    assert (
        collect_sorted_rows(decode_messages(messages_df), "verdict", "campaign_id")
        == [("ok", 5)] * 10
    )


def test_datetime_functions_ignore_session_time_zone_dst(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2024, 10, 6, 2, 30, 15, 500),
        datetime(2025, 4, 6, 2, 59, 59),
        datetime(1969, 1, 1, 3, 5, 1),
    ]
    start = datetime(2024, 10, 5)
    expected = {
        times.hour_start: [
            ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
        ],
        times.minute_start: [ts.replace(second=0, microsecond=0) for ts in timestamps],
        times.week_start: [
            ts.date() - timedelta(days=ts.weekday()) for ts in timestamps
        ],
        lambda ts: times.seconds_between(times.timestamp_literal(start), ts): [
            Decimal((ts - start) // timedelta(microseconds=1)) / 10**6
            for ts in timestamps
        ],
    }
    for function, values in expected.items():
        assert (
            apply_column_function(spark, function, timestamps, schemas.TIMESTAMP_NTZ)
            == values
        )
