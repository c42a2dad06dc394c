"""Regex patterns that generate candidate PII spans, and the features used to classify them.

Quantifiers are possessive or bounded, and a pattern only starts matching at the beginning of a run
of its characters. Matching therefore takes linear time and constant stack, even on a megabyte of digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlake.llm.pii.arrays import let, running

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """Generates the leftmost non-overlapping matches of ``pattern``. ``hint`` is a cheap prefilter that every match must pass."""

    kind: str
    hint: str
    pattern: str


# Formats that count as PII regardless of context, provided they pass ``is_valid``.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)
# Formats that also occur in non-PII text. Their candidates can overlap each other and the strict matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"[@\])]",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++){0,8}",
    ),
    CandidateGenerator(
        "ip",
        "[:=]",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator("secret", "[:=]", r"""(?<=[:=] ?["']?)[^\s"':=,;&]{6,}+"""),
    CandidateGenerator(
        "secret", "[0-9]|AKIA", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|AKIA)[\w+/-]{16,}+"
    ),
    CandidateGenerator(
        "card", "[0-9]", r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]\1?){8,14}[0-9](?![0-9])"
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?![0-9])"
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "[0-9]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
)

# Context keywords that precede each PII type, and keywords that precede non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "telefon"),
    "national_id": ("ssn", "social security number", "taxpayer", "national id"),
    "iban": ("iban", "account", "bank", "transfer to"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "key",
        "bearer",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "sha",
    "md5",
    "serial",
    "ref",
    "sku",
    "total",
)

# Count features: digits, lowercase and uppercase letters, digit runs, then separators and symbols.
COUNT_PATTERNS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[0-9]++",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    "[()]",
    r"[^\w ()./:-]",
)
# Shape features: hexadecimal, date, North American phone number, social security number,
# dialling prefix, card issuer's first digit, compressed IPv6 address, domain, well-known key prefix.
SHAPE_PATTERNS = (
    "^[0-9A-Fa-f]++$",
    r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})\b",
    r"^(?:1[ .-])?\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^(?:\+|\(?0)",
    "^[3-6]",
    "::",
    r"(?:\.|dot[\])] ?)[A-Za-z]{2,}+$",
    "^(?:AKIA|ghp_|sk_live_|xox[bp]-|AIza)",
)

_CANDIDATES_TYPE = (
    "array<struct<start:int,end:int,kind:int,value:string,before:string,after:string>>"
)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return candidate spans with ``start``, ``end``, ``kind`` (an index into ``PII_TYPES``), ``value`` and context."""
    matches_by_hint = [
        F.when(
            text.rlike(hint),
            F.concat(*[_find_matches(text, generator) for generator in group]),
        ).otherwise(F.array().cast(_CANDIDATES_TYPE))
        for hint, group in groupby(generators, lambda generator: generator.hint)
    ]
    return F.concat(*matches_by_hint)


def is_valid(span: Column) -> Column:
    """Check that IP octets are at most 255, cards have 14-19 digits and pass the Luhn check, and phones have 10-15 digits."""
    kind, value = span["kind"], span["value"]
    digit_count = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(
            kind == PII_TYPES.index("ip"),
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(
            kind == PII_TYPES.index("card"),
            F.when(digit_count.between(14, 19), _passes_luhn(value)).otherwise(False),
        )
        .when(kind == PII_TYPES.index("phone"), digit_count.between(10, 15))
        .otherwise(True)
    )


def features(span: Column) -> Column:
    """Build the integer feature vector for a candidate's PII type, format and context."""
    kind = span["kind"]
    value = span["value"]
    before = span["before"]
    after = span["after"]
    has_type_cue = F.coalesce(
        *[
            F.when(kind == i, before.rlike(_build_cue_pattern(CUES[name])))
            for i, name in enumerate(PII_TYPES)
        ]
    )
    flags = [
        *[kind == i for i in range(len(PII_TYPES))],
        *[value.rlike(shape) for shape in SHAPE_PATTERNS],
        F.when(kind == PII_TYPES.index("card"), _passes_luhn(value))
        .when(kind == PII_TYPES.index("iban"), _passes_mod_97(value))
        .otherwise(False),
        has_type_cue,
        before.rlike(_build_cue_pattern(NON_PII_CUES)),
        before.rlike(r"[\w/#$.-]\z"),
        after.rlike(r"^(?:[\w/%]|[.,:-][0-9])"),
    ]
    counts = [
        F.length(value),
        *[F.regexp_count(value, F.lit(pattern)) for pattern in COUNT_PATTERNS],
    ]
    return F.concat(F.array(*counts), F.array(*flags).cast("array<int>"))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's spans. Spark does not return match offsets, so they are running sums of match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(segment_lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(PII_TYPES.index(generator.kind)).alias("kind"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(
            F.array().cast(_CANDIDATES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _build_cue_pattern(cues: Sequence[str]) -> str:
    """Build a regex matching text that ends with a cue, optionally followed by one more word."""
    return rf"(?i)(?<![a-z])(?:{'|'.join(cues)})(?![a-z])\W*+(?:\w++\W*+)?\z"


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(
        F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")
    )
    terms = F.transform(
        digits,
        lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda remainder, n: (remainder * F.when(n > 9, 100).otherwise(10) + n)
            % 97,
        )
        == 1
    )
