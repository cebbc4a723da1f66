"""Strict JSON validation for string columns, with no limit on nesting depth or token length.

Spark's JSON functions are lenient (they accept single quotes and ignore anything after the first value), yet
fail on deeply nested values and very long numbers. These helpers accept exactly standard JSON.

A regular expression handles input up to a fixed nesting depth. Deeper input falls back to a pushdown
automaton that scans the tokens without recursion. Both run in the JVM.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_MAX_PATTERN_DEPTH = 3

# Transition table: top stack symbol -> token type -> symbols that replace it. A symbol denotes the expected input:
# a value (V), a first element (A), more elements (a), a first member (O), more members (o), a key (K) or a colon.
# Strings have token type ", and other scalars have token type 0.
_PARSER_TRANSITIONS = {
    "V": {'"': "", "0": "", "[": "A", "{": "O"},
    "A": {'"': "a", "0": "a", "[": "Aa", "{": "Oa", "]": ""},
    "a": {",": "Va", "]": ""},
    "O": {'"': ":Vo", "}": ""},
    "o": {",": "K", "}": ""},
    "K": {'"': ":Vo"},
    ":": {":": ""},
}
_PARSER_TRANSITIONS_JSON = json.dumps(
    {
        symbol + token_type: replacement
        for symbol, transitions in _PARSER_TRANSITIONS.items()
        for token_type, replacement in transitions.items()
    }
)


def parse_json(text: Column, schema: str) -> Column:
    """Parse the first JSON value in ``text`` using ``schema``."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}{_WHITESPACE_PATTERN}(?:(?>{item}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\{closing})|(?=\{closing})))*+\{closing}"


def _member_pattern(key: str, value: str) -> str:
    return f"{key}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{value}"


def _value_pattern(depth: int) -> str:
    """Build a regex that matches any JSON value nested at most ``depth`` levels deep."""
    if depth == 0:
        return f"(?:{_SCALAR_PATTERN})"
    inner = _value_pattern(depth - 1)
    return f"(?:{_SCALAR_PATTERN}|{_container_pattern('[', inner, ']')}|{_container_pattern('{', _member_pattern(_STRING_PATTERN, inner), '}')})"


def _spellings(key: str) -> str:
    """Build a regex for ``key`` (letters, digits and underscores only) as a JSON string, allowing Unicode escapes."""
    return '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) + '"'


def _is_shallow_json(text: Column) -> Column:
    return text.rlike(
        rf"^{_WHITESPACE_PATTERN}{_value_pattern(_MAX_PATTERN_DEPTH)}{_WHITESPACE_PATTERN}\z"
    )


def _may_exceed_pattern_depth(text: Column) -> Column:
    return text.rlike(rf"^(?:[^\[{{]*+[\[{{]){{{_MAX_PATTERN_DEPTH + 1}}}")


def _scan_for_key(text: Column, key: str) -> Column:
    """Return the first token of the last top-level value of ``key``: empty if absent, null if the JSON is invalid."""
    transitions = F.from_json(F.lit(_PARSER_TRANSITIONS_JSON), "map<string,string>")

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["stack"]
        token_type = F.when(token.rlike('^[0-9]|^[^"].'), "0").when(
            token != '"', F.substring(token, 1, 1)
        )
        return F.struct(
            F.concat(
                transitions[F.concat(F.substring(stack, 1, 1), token_type)],
                F.substr(stack, F.lit(2)),
            ).alias("stack"),
            F.when(stack.isin("O", "K"), token.rlike(f"^{_spellings(key)}"))
            .otherwise(state["at_key"])
            .alias("at_key"),
            F.when(state["at_key"] & (stack == "Vo"), token)
            .otherwise(state["value"])
            .alias("value"),
        )

    tokens = F.regexp_extract_all(text, F.lit(rf"(?s){_SCALAR_PATTERN}|[^ \t\n\r]"), 0)
    initial_state = F.expr("named_struct('stack', 'V', 'at_key', false, 'value', '')")
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state["stack"] == "", state["value"]),
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, ignoring surrounding whitespace. Never null."""
    return text.isNotNull() & (
        _is_shallow_json(text)
        | (_may_exceed_pattern_depth(text) & _scan_for_key(text, "").isNotNull())
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never null."""
    return text.rlike(r"^\s*\{") & is_json(text)


def is_json_array(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON array. Never null."""
    return text.rlike(r"^\s*\[") & is_json(text)


def extract_json_token(text: Column, key: str) -> Column:
    """Extract the last top-level value of ``key`` as raw JSON. Arrays and objects may yield only their opening bracket.

    Return null or an empty string if the key is absent or ``text`` is not exactly one JSON object.
    """
    value_regex = _value_pattern(_MAX_PATTERN_DEPTH - 1)
    member_regex = f"{_member_pattern(_spellings(key), f'({value_regex})')}|{_member_pattern(_STRING_PATTERN, value_regex)}"
    shallow_match = F.regexp_extract(
        text,
        rf"^{_WHITESPACE_PATTERN}{_container_pattern('{', member_regex, '}')}{_WHITESPACE_PATTERN}\z",
        1,
    )
    return F.when(
        _may_exceed_pattern_depth(text) & ~_is_shallow_json(text),
        _scan_for_key(text, key),
    ).otherwise(shallow_match)


def unquote_token(token: Column) -> Column:
    """Unquote and unescape a JSON string token. Other scalars are returned unchanged."""

    def decode(raw_token: Column) -> Column:
        unescaped = parse_json(
            F.concat(F.lit("["), raw_token, F.lit("]")), "array<string>"
        )[0]
        return F.when(raw_token.rlike(r'^"[^\\]*+\\'), unescaped).otherwise(
            F.btrim(raw_token, F.lit('"'))
        )

    # The single-element array binds the token to a lambda variable, so it is not re-evaluated for each use.
    return F.transform(F.array(token), decode)[0]


def json_type(value: Column) -> Column:
    """Return the SQL type name of a variant, such as BIGINT or STRING, or VOID if it is JSON null or missing."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
