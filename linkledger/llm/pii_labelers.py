"""Regex patterns that detect candidate PII spans, and the labeling functions that vote on them.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy, since their reliability is
estimated from the corpus. Patterns use possessive quantifiers and lookbehinds so that they run in linear time
and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "name",
    "address",
    "credential",
)
LABELERS = ("regex", "gazetteer", "context")

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine
    Charles Christian Christine Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François Frank
    George Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan
    Julia Jürgen Karen Karl Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria María Marie Mark
    Martin Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
# Capitalised words that usually start a place name, product name or sentence rather than a person's name.
NOT_GIVEN_NAMES = """Apache Creative Das Der Die El General La Las Le Les Los New North Public Saint San Santa South
    The This United""".split()
# Common last words of place and organisation names.
NOT_FAMILY_NAMES = "Airport Avenue Bank College Company Foundation Hospital License Park Road Street University".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
# API key prefixes of well-known services.
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk_live_ xoxb- xoxp-".split()

# Context words indicating that the following number is a non-personal identifier.
_SERIAL_CUES = """article build chapter checksum commit invoice isbn item model order part ref release section serial
    sku ticket version"""
_PHONE_CUES = (
    "call cell fax mobile móvil phone tel tél telefon teléfono telephone téléphone"
)
_MAIL_CUES = "contact correo courriel e-mail email kontakt mail write"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?|\.)"
_IP_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_TITLES = "Dear Doña Dr Frau Hello Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda text: text.rlike(pattern)


def _is_card_number(text: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(text)), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(text)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(text: Column) -> Column:
    return F.length(_extract_digits(text)).between(10, 15)


def _is_iban(text: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class SpanFinder:
    """A ``pattern`` that matches candidate spans of one PII ``kind``, plus the rules used to label them.

    ``hint`` is a cheap prefilter regex that matches every text containing a candidate. ``well_formed`` validates
    a match and returns true, false, or null to abstain. ``listed`` and ``excluded`` are gazetteer patterns that
    vote for and against a match. ``cues`` are context words that typically precede such a span. For a ``base``
    finder, ``well_formed`` alone determines whether a span is accepted or rejected.
    """

    kind: str
    pattern: str
    hint: str
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str = "(?!)"
    excluded: str = "(?!)"
    base: bool = False

    def votes(self, text: Column, left_context: Column) -> Column:
        """Return a struct of the ``LABELERS`` votes for the matched ``text``, given its ``left_context``."""

        def preceded_by(cue_words: str, max_gap_words: int) -> Column:
            cue_pattern = rf"(?iu)(?<!\p{{L}}){_regex_alternation(cue_words.split())}"
            return left_context.rlike(
                rf"{cue_pattern}(?:[^\p{{L}}\n]+\p{{L}}+){{0,{max_gap_words}}}[^\p{{L}}\n]*\z"
            )

        well_formed = self.well_formed(text)
        return F.struct(
            F.coalesce(2 * well_formed.cast("int") - 1, F.lit(0)).alias("regex"),
            _vote(text.rlike(self.listed), text.rlike(self.excluded)).alias(
                "gazetteer"
            ),
            _vote(
                preceded_by(self.cues, 2 * (self.kind != "name")),
                preceded_by(_SERIAL_CUES, 0),
            ).alias("context"),
        )


SPAN_FINDERS = (
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        well_formed=F.isnotnull,
        cues=_MAIL_CUES,
        listed=rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        base=True,
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        well_formed=_regex_matcher(
            rf"^{_IP_OCTET_PATTERN}(?:\.{_IP_OCTET_PATTERN}){{3}}$"
        ),
        cues="address client host ip server",
        excluded=r"^(?:0|127|255)\.",
        base=True,
    ),
    SpanFinder(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        well_formed=_is_card_number,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        listed="^(?:34|37|4|5[1-5]|6011|65).{12}",
        base=True,
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        well_formed=_is_phone_number,
        cues=_PHONE_CUES,
        listed=r"^\+(?:1|3[1-49]|4[13-9]|52)",
        excluded=r"^\+0",
        base=True,
    ),
    # Email addresses obfuscated to evade scrapers, e.g. "user [at] example [dot] com".
    SpanFinder(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
        hint=r"[\[(]",
        well_formed=_regex_matcher("[A-Za-z]{2}$"),
        cues=_MAIL_CUES,
        listed=rf"(?i)\b{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
    ),
    # Phone numbers without a country code.
    SpanFinder(
        "phone",
        r"(?<![\w+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![\w-])",
        hint="[0-9]",
        well_formed=lambda text: F.when(
            ~F.length(_extract_digits(text)).between(7, 12), False
        ).when(
            text.rlike(
                r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}$|^0[1-9](?: [0-9]{2}){4}$"
            ),
            True,
        ),
        cues=_PHONE_CUES,
        excluded=r"^(?:19|20)[0-9]{2}\b|\.(?:19|20)[0-9]{2}$",
    ),
    SpanFinder(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        well_formed=_regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="security ssn taxpayer",
    ),
    SpanFinder(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        hint="[0-9]",
        well_formed=_is_iban,
        cues="account compte cuenta iban konto",
        listed=f"^{_regex_alternation(IBAN_COUNTRIES)}",
    ),
    # Match only the last two words of a capitalised sequence, to skip a title or the first word of a sentence.
    SpanFinder(
        "name",
        rf"(?<!\p{{L}}){_CAPITALIZED_WORD_PATTERN}(?: \p{{Lu}}\.)? {_CAPITALIZED_WORD_PATTERN}(?:-{_CAPITALIZED_WORD_PATTERN})?+(?!\p{{L}}| \p{{Lu}}\p{{Ll}})",
        hint=r"\p{Ll} \p{Lu}",
        well_formed=lambda text: F.when(text.rlike(r" \p{Lu}\. .*-"), True),
        cues=f"{_TITLES} name named signed",
        listed=f"^{_regex_alternation(GIVEN_NAMES)} ",
        excluded=f"^{_regex_alternation(NOT_GIVEN_NAMES)} | {_regex_alternation(NOT_FAMILY_NAMES)}$",
    ),
    SpanFinder(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        hint="[0-9]",
        well_formed=lambda text: F.when(text.startswith("0"), False),
        cues="address adresse dirección live lives wohnt",
        listed=f" {_regex_alternation(STREET_TYPES)}$",
    ),
    # API keys and access tokens. A hexadecimal key looks like any hash, so only its context can identify it.
    SpanFinder(
        "credential",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        hint="[0-9]",
        well_formed=lambda text: F.when(~text.rlike("[A-Za-z]"), False).when(
            F.regexp_count(text, F.lit("[a-z][0-9]*+[A-Z]")) >= 4, True
        ),
        cues="bearer key password secret token",
        listed=f"^{_regex_alternation(KEY_PREFIXES)}",
    ),
)
