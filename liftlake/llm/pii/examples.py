"""Labelled training sentences for when no annotated corpus is available. All values are synthetic."""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.llm.pii.candidates import CUES, NON_PII_CUES

# In a template, <d3> expands to three random digits and <d3-5> to between three and five; likewise for other alphabets.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
# Formats that are recognisable as PII without context. "?" is a placeholder for a check digit.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<l3-8>.<l3-8>@<l4-9>.com",
        "<l3-9> [at] <l4-9> [dot] org",
        "<l3-9>(at)<l4-9>.net",
        "<l4-9> @ <l4-9>.de",
    ),
    "ip": (
        "2001:<h3-4>:<h1-4>:<h1-4>:<h1-4>:<h1-4>:<h1-4>:<h1-4>",
        "2a<h2>:<h3-4>::<h1-4>:<h1-4>",
    ),
    "card": (
        "4<d14>?",
        "5<d3> <d4> <d4> <d3>?",
        "4<d3>.<d4>.<d4>.<d3>?",
        "37<d2>-<d6>-<d4>?",
    ),
    "phone": (
        "(<n1><d2>) <d3>-<d4>",
        "<n1><d2>-<d3>-<d4>",
        "<n1><d2>.<d3>.<d4>",
        "1-<n1><d2>-<d3>-<d4>",
        "+1 (<n1><d2>) <d3>-<d4>",
        "+<n2> <d2-3> <d4-7>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n2> <d4> <d4>",
    ),
    "national_id": ("<d3>-<d2>-<d4>",),
    "iban": (
        "DE??<d18>",
        "FR?? <d4> <d4> <d4> <d4> <d4> <d3>",
        "GB?? BANK <d4> <d4> <d4> <d2>",
        "ES??<d20>",
    ),
    "secret": (
        "AKIA<u16>",
        "ghp_<d1><m35>",
        "sk_live_<d1><m23>",
        "xoxb-<d11>-<m24>",
        "AIza<d1><m34>",
    ),
}
# Formats that count as PII only when preceded by a cue.
AMBIGUOUS_TEMPLATES = {
    "card": ("4<d11>?",),
    "phone": ("<n1><d9>", "<n1><d2>-<d4>", "0<n2>/<d6-8>"),
    "national_id": ("<d9>", "<d3> <d2> <d4>"),
    "secret": (
        "<d1><h15-31>",
        "<h8><d1><h23-55>",
        "<m5-20><d1><m10-20>",
        "<l4-9><d2-4>!",
        "<m8-14>",
    ),
}
# Hard negatives that the candidate generators also match: dates, times, amounts, versions, ids and non-personal addresses.
NON_PII_TEMPLATES = (
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "<n1>/2<d1>/20<d2>",
    "19<d2>-20<d2>",
    "1<d1>:2<d1>:3<d1>",
    "<n1> <d3> <d3>",
    "<n2-5>.<d2-9>",
    "<n1>.<d1-2>.<d3-5>",
    "<n2>.<d1-2>.1<d2>.<d1-2>",
    "1<d2>.1<d2>.<d2-3>.<d2-3>",
    "<n1><d6-19>",
    "<n1><d1> <d2> <d2> <d2>",
    "978-<d1>-<d3>-<d5>-<d1>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "AB<d10-20>",
    "<h2>:<h2>:<h2>:<h2>:<h2>:<h2>",
    "<l3-8>@<d1>.<d1-2>.<d1>",
    "<l3-8> @<l4-9>",
    "<l4-9>_<l6-9>_20<d2>",
    "https://<l4-9>.com/<l4-9>/<d4-8>",
    "<l4-9>: <l6-12>",
    "<l2-6>=<m6-24>",
)
CUE_CONNECTORS = {
    "secret": ("={}", ' = "{}"', ": {}", "='{}'", '": "{}"'),
    "other": (" {}", ": {}", " is {}", " no. {}"),
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled ``spans``. About half are negatives that only resemble PII."""
    rng = random.Random(seed)
    schema = (
        "array<struct<text:string,spans:array<struct<kind:string,start:int,end:int>>>>"
    )
    rows = F.from_json(
        F.lit(json.dumps([_generate_example(rng) for _ in range(count)])), schema
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _generate_example(rng: random.Random) -> dict:
    def generate_filler() -> str:
        return " ".join(_fill_template("<l2-8>", rng) for _ in range(rng.randrange(4)))

    template_group = rng.choice(
        [UNAMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, {None: NON_PII_TEMPLATES}]
    )
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in template_group.items()
            for template in templates
        ]
    )
    value = _with_check_digits(_fill_template(template, rng))
    has_pii_cue = kind is not None and rng.random() < 0.5
    cues = (
        CUES[kind]
        if has_pii_cue
        else (
            NON_PII_CUES
            if template_group is not UNAMBIGUOUS_TEMPLATES and rng.random() < 0.5
            else ()
        )
    )
    context_template = (
        rng.choice(cues) + rng.choice(CUE_CONNECTORS.get(kind, CUE_CONNECTORS["other"]))
        if cues
        else "{}"
    )
    before, after = (
        f"{generate_filler()} {context_template}{rng.choice(['', '', ',', ';'])} {generate_filler()}".split(
            "{}"
        )
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {
        "text": before + value + after,
        "spans": (
            [span] if has_pii_cue or template_group is UNAMBIGUOUS_TEMPLATES else []
        ),
    }


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)


def _with_check_digits(value: str) -> str:
    if "??" in value:
        rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
        return value.replace(
            "??", f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}"
        )
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return value.replace("?", str(-total % 10))
