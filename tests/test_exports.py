"""Test export file parsing against a character-by-character reference parser. The malformed files are synthetic."""

import random
from datetime import date

from pyspark.sql import functions as F

from liftlake.functions import csv_text
from liftlake.plans import exports
from liftlake.schemas import FIELDS
from tests.samples import (
    format_csv_line,
    make_export_csv,
    create_df,
    make_set_record,
    collect_sorted,
)

DAY = date(2026, 7, 1)
BOM = "\N{BYTE ORDER MARK}"


def create_files_df(spark, *contents: str):
    rows = [
        {"file": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return create_df(spark, {"file": "int", "content": "string"}, rows)


def parse_csv_reference(text: str) -> list[list[str | None]] | None:
    """Parse CSV text into records, including the header. Return None if the quoting is malformed."""
    records = []
    fields = []
    value = ""
    state = "start"
    characters = iter(text.removeprefix(BOM) + "\r\n")
    for character in characters:
        if state == "quoted":
            value, state = (
                (value, "closed") if character == '"' else (value + character, state)
            )
        elif character == '"' and state != "plain":
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif character in ",\n" or (character == "\r" and next(characters) == "\n"):
            if character == "," or fields or state != "start":
                fields.append(None if state == "start" or value == "\\N" else value)
            if character != "," and fields:
                records.append(fields)
                fields = []
            value, state = "", "start"
        elif character in '"\r' or state == "closed":
            return None
        else:
            value, state = value + character, "plain"
    return None if state == "quoted" else records


def test_parsing_matches_reference_parser_on_random_text(spark):
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"a,\n"',
        "\n",
        "\r\n",
        "\r",
        "\\N",
        "\N{FIRE}",
        BOM,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(4000)]
    content = F.col("content")
    values = F.when(
        csv_text.is_well_quoted(content),
        F.transform(csv_text.extract_data_records(content), csv_text.record_values),
    )
    parsed_df = create_files_df(spark, *texts).select(
        content, values, csv_text.is_well_formed(content, 2)
    )
    for text, records, is_well_formed in parsed_df.collect():
        expected = parse_csv_reference(text)
        assert records == (expected and expected[1:]), repr(text)
        assert is_well_formed == (
            expected is not None and all(len(record) == 2 for record in expected[1:])
        ), repr(text)


def test_arbitrary_field_values_round_trip(spark):
    rng = random.Random(6)
    tokens = [
        "a",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "\N{FIRE}",
        "\N{NULL}",
        BOM,
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
    ]

    def generate_field() -> tuple[str | None, str]:
        value = "".join(
            rng.choices(
                tokens,
                [9, 4, 1, 2, 1, 1, 1, 0.1, 0.1, 2, 2, 1, 1, 1],
                k=rng.randrange(4),
            )
        )
        if rng.random() < 0.5 and not set(value) & set(',"\r\n'):
            return value or None, value
        return value, format_csv_line([value])

    records = [[generate_field() for _ in FIELDS] for _ in range(1500)]
    text = "header\n" + "\n".join(
        ",".join(serialized for _, serialized in record) for record in records
    )
    actual = collect_sorted(
        exports.read_by_position(create_files_df(spark, text)), "record_number", *FIELDS
    )
    assert actual == [
        (number, *(value for value, _ in record))
        for number, record in enumerate(records, 1)
    ]


def test_large_file_with_long_note_is_not_truncated(spark):
    note = 'say "more",\n' * 50_000
    records = [make_set_record(DAY, index) for index in range(20_000)] + [
        make_set_record(DAY, exercise_notes=note)
    ]
    files_df = create_files_df(spark, make_export_csv(records))
    assert collect_sorted(exports.validate(files_df), "verdict", "records") == [
        ("ok", len(records))
    ]
    rows = (
        exports.read_by_position(files_df)
        .select("record_number", "exercise_notes")
        .collect()
    )
    assert rows[-1] == (len(records), note)


def test_validation_reports_failure_reasons(spark):
    record = make_set_record(DAY, exercise_notes="two\nlines")
    valid_csv = make_export_csv([record] * 2)
    cases = {
        valid_csv: ("ok", "expected", 2, 0, None),
        BOM
        + make_export_csv([record], line_end="\r\n\r\n"): (
            "ok",
            "expected",
            1,
            0,
            None,
        ),
        make_export_csv([record], FIELDS[::-1]): ("ok", "reordered", 1, 0, None),
        make_export_csv([]): ("ok", "expected", 0, 0, None),
        "": ("ok", "missing", 0, 0, None),
        valid_csv + "a,b\n" + "c\n": ("bad_width", "expected", 4, 2, 3),
        make_export_csv([record], [*FIELDS, "pulse"]): (
            "bad_width",
            "different",
            1,
            1,
            1,
        ),
        valid_csv + '"cut off': ("bad_quoting", None, None, None, None),
    }
    assert [
        row[1:]
        for row in collect_sorted(exports.validate(create_files_df(spark, *cases)))
    ] == list(cases.values())


def test_read_by_header_maps_columns_by_name_and_reports_rejections(spark):
    record = make_set_record(DAY, weight_kg="45")
    parsed_df = exports.read_by_header(
        create_files_df(
            spark,
            make_export_csv([record], FIELDS[::-1]),
            make_export_csv([record], ["weight_kg", "end_time", "reps"])
            + "too,short\n",
            'reps,end_time,reps\n"1",,"2"\n',
            make_export_csv([record], ["title", "reps"]),
            'end_time\n"open',
        )
    )
    assert collect_sorted(
        parsed_df.filter(F.isnull("left_out")), "file", "weight_lbs", "reps"
    ) == [
        (0, "100", "5"),
        (1, None, "5"),
        (2, None, "2"),
    ]
    assert collect_sorted(
        parsed_df.filter(F.col("left_out").isNotNull()),
        "file",
        "record_number",
        "left_out",
    ) == [
        (1, 2, "bad_width"),
        (3, None, "no_end_time"),
        (4, None, "bad_quoting"),
    ]
