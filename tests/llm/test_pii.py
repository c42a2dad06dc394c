"""Test PII detection against reference regular expressions and hand-labelled sentences. All PII is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlake.llm import queries
from liftlake.llm.pii.boosting import BoostedTrees
from liftlake.llm.pii.detector import PiiDetector
from liftlake.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NUMBERS = ["1.2.3.4", "256", "007", "4111 1111 1111 1111", "+1 555 010 9999"]
FRAGMENTS = [*" .-+(@a1é\N{FIRE}\n", "a@b.c", "_x@y.zz", *NUMBERS]
REDACTIONS = {
    "Write to jo [at] example [dot] org today": "Write to <EMAIL> today",
    "\N{FIRE} ring (415) 555-0199 or 415.555.0142": "\N{FIRE} ring <PHONE> or <PHONE>",
    "my ssn is 078051120 now": "my ssn is <NATIONAL_ID> now",
    "pay GB82 WEST 1234 5698 7654 32 soon": "pay <IBAN> soon",
    "set password=hunter22! there": "set password=<SECRET> there",
    'use token = "3f786850e387550fdab836ed7e6dc881de23001b" here': 'use token = "<SECRET>" here',
    "from 2001:db8::8a2e:7334 again": "from <IP> again",
    "both 10.0.0.1@example.com and +3782 822463 10005": "both <EMAIL> and <PHONE>",
}
NON_PII_TEXTS = [
    "order 078051120 was sent on 2024-03-15 at 12:30:45",
    "commit 3f786850e387550fdab836ed7e6dc881de23001b fixes version 10.2.4512",
    "between 1914-1918 some 8 500 000 died; note: nothing else",
    "pi is 3.14159265 and ISBN 978-3-161-48410-0",
]


def is_valid_match(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }.get(pii_type, True)


def strict_spans(text: str | None) -> list[tuple]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid_match(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_patterns(spark, detector, chance):
    texts = [
        "".join(chance.choices(FRAGMENTS, k=chance.randrange(30))) for _ in range(1500)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    actual = detector.find(
        with_conflicting_columns(make_documents(spark, rows), "spans")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [span[:3] for span in row.spans if span.strict] == strict_spans(
            row.text
        ), row.text


def test_redacts_pii_based_on_format_and_context(spark, detector):
    expected = REDACTIONS | {text: text for text in [*NON_PII_TEXTS, None, ""]}
    docs = with_conflicting_columns(make_documents(spark, enumerate(expected)), "spans")
    assert collect_sorted(detector.redact(docs)) == [
        (*row, "mine", "mine") for row in enumerate(expected.values())
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detector.find(
        generate_synthetic_examples(spark, 2000, seed=99), spans_column="found"
    ).collect()
    true_spans = {
        (row.text, span.start, span.end) for row in rows for span in row.spans
    }
    detected_spans = {
        (row.text, span.start, span.end): span.strict
        for row in rows
        for span in row.found
    }
    model_spans = {span for span, is_strict in detected_spans.items() if not is_strict}
    assert len(true_spans & set(detected_spans)) >= 0.97 * len(true_spans) and len(
        true_spans & model_spans
    ) >= 0.95 * len(model_spans), (model_spans - true_spans)


def test_long_runs_and_many_matches_do_not_hang_or_overflow_stack(spark, detector):
    runs = [run * 100_000 for run in ("a", "1", "1 ", "1.", "a.", "+1")]
    texts = [*(f"{run} @" for run in runs), "é a@b.co " * 10_000]
    redacted = [
        text
        for _, text in collect_sorted(
            detector.redact(make_documents(spark, enumerate(texts), partitions=7))
        )
    ]
    assert redacted[:2] == texts[:2] and redacted[-1] == "é <EMAIL> " * 10_000


def test_query_plan_has_no_python_udf_or_shuffle(spark, detector, sample_dir, capsys):
    detector.redact(queries.read_table(spark, sample_dir, "documents")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_boosted_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels, count=20, depth=2)
    assert np.array_equal(trees.margins(features) > 0, labels)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = features_df.select(trees.margin(F.col("features"))).collect()
    assert [margin for (margin,) in margins] == list(trees.margins(features))


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark, detector):
    assert detector.redact(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        PiiDetector.fit(generate_synthetic_examples(spark, 0))


def test_detects_strict_spans_secrets_and_adjacent_numbers_in_sample_data(
    spark, data_root
):
    texts = dict(read_stored_rows(data_root / "sf0.1", "documents", "doc_id", "text"))
    for row in queries.personal_data(spark, str(data_root / "sf0.1")).collect():
        spans = strict_spans(text := texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        secrets = re.finditer(
            r'(?i)AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+', text
        )
        expected = {
            *serialized_spans,
            *(f"secret:{match.start()}:{match.end()}" for match in secrets),
        }
        actual = set(filter(None, row.spans.split(",")))
        assert expected <= actual
        for pii_type, start, end in (span.split(":") for span in actual - expected):
            value = text[int(start) : int(end)]
            assert re.fullmatch(
                REFERENCE_PATTERNS.get(pii_type, ""), value
            ) and is_valid_match(pii_type, value), text[: int(end)][-90:]
    assert not texts
