"""Tests for cast, key, path and date functions. The malformed inputs are synthetic."""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from liftlake import schemas
from liftlake.functions import casts, keys, paths, times, titles
from tests.samples import create_df, format_export_time


@pytest.fixture
def evaluate(awkward_session):
    """Apply a column function to each input. Results must not depend on the session time zone."""

    def apply_function(column_fn, inputs, sql_type="string") -> dict:
        df = create_df(
            awkward_session, {"given": sql_type}, [{"given": value} for value in inputs]
        )
        return dict(df.select("given", column_fn(F.col("given"))).collect())

    return apply_function


def test_safe_timestamp_parses_valid_strings(evaluate):
    cases = {
        "Mar 4, 2025, 7:05 PM": datetime(2025, 3, 4, 19, 5),
        "mAR 04, 2025, 07:05 pm": datetime(2025, 3, 4, 19, 5),
        "Jan 1, 2025, 12:00 AM": datetime(2025, 1, 1, 0, 0),
        "Jan 1, 2025, 12:00 PM": datetime(2025, 1, 1, 12, 0),
        "Feb 29, 2024, 11:59 PM": datetime(2024, 2, 29, 23, 59),
        # This time falls in a daylight saving gap in the session time zone.
        "Mar 8, 2026, 2:30 AM": datetime(2026, 3, 8, 2, 30),
        "Jan 1, 0001, 1:00 AM": datetime(1, 1, 1, 1, 0),
    }
    assert evaluate(casts.safe_timestamp, cases) == cases


def test_timestamps_round_trip_across_full_year(evaluate):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=317 * step) for step in range(1700)
    ]
    cases = {format_export_time(timestamp): timestamp for timestamp in timestamps}
    assert evaluate(casts.safe_timestamp, cases) == cases


def test_safe_timestamp_returns_null_for_invalid_strings(evaluate):
    inputs = [
        *(
            None,
            "",
            "Feb 29, 2025, 1:00 PM",
            "Mar 0, 2025, 7:05 PM",
            "Mar 32, 2025, 7:05 PM",
            "Mar 4, 25, 7:05 PM",
        ),
        *(
            "Mar 4, 2025, 0:05 PM",
            "Mar 4, 2025, 13:05 PM",
            "Mar 4, 2025, 7:60 PM",
            "Mar 4, 2025, 7:5 PM",
        ),
        *(
            "March 4, 2025, 7:05 PM",
            "Mrz 4, 2025, 7:05 PM",
            "Mar  4, 2025, 7:05 PM",
            " Mar 4, 2025, 7:05 PM",
        ),
        *(
            "Mar 4, 2025, 7:05 PM\n",
            "Mar 4, 2025, 7:05\N{NARROW NO-BREAK SPACE}PM",
            "2025-03-04 19:05:00",
        ),
    ]
    assert evaluate(casts.safe_timestamp, inputs) == dict.fromkeys(inputs)


def test_safe_decimal_rounds_half_away_from_zero(evaluate):
    cases = {
        "92.5": 93,
        "-92.5": -93,
        "92.4999999999999999999": 92,
        "5.": 5,
        ".5": 1,
        "+7": 7,
        " 8 ": 8,
        "007": 7,
    }
    cases |= {
        "1e2": 100,
        "25E-1": 3,
        "0e999": 0,
        "1e-999999999": 0,
        "9" * 38: int("9" * 38),
    }
    assert evaluate(casts.safe_decimal, cases) == cases


def test_safe_decimal_rounds_without_floating_point_error(evaluate):
    cases = {
        "92.5": Decimal("92.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1" * 37: None,
    }
    assert evaluate(lambda col: casts.safe_decimal(col, 2), cases) == cases


@pytest.mark.parametrize("cast", [casts.safe_decimal, casts.safe_double])
def test_numeric_casts_return_null_for_invalid_strings(evaluate, cast):
    inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "1,000",
        "NaN",
        "inf",
        "1.5d",
        "0x10",
        "\t5",
        "5\n",
        "1 0",
        "1e999999999",
    ]
    assert evaluate(cast, inputs) == dict.fromkeys(inputs)


def test_safe_decimal_returns_null_on_overflow(evaluate):
    inputs = ["1" + "0" * 38, "9" * 38 + ".5", "1e38"]
    assert evaluate(casts.safe_decimal, inputs) == dict.fromkeys(inputs)


def test_blank_to_null_converts_only_empty_strings(evaluate):
    cases = {None: None, "": None, " ": " ", "a": "a"}
    assert evaluate(casts.blank_to_null, cases) == cases


def test_surrogate_key_hashes_utf8_and_propagates_nulls(evaluate):
    def md5(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    cases = {"\N{FIRE}": md5("a|\N{FIRE}|0"), "": md5("a||0"), None: None}
    assert (
        evaluate(lambda col: keys.surrogate_key(F.lit("a"), col, F.lit("0")), cases)
        == cases
    )


def test_fingerprint_is_sensitive_to_column_position(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("", ""),
        ("xy", ""),
        ("x", "y"),
    ]
    df = create_df(
        spark, {"a": "string", "b": "string"}, [{"a": a, "b": b} for a, b in pairs * 2]
    )
    assert df.select(keys.fingerprint(["a", "b"])).distinct().count() == len(pairs)


def test_matches_export_paths_and_extracts_run_dates(evaluate):
    cases = {
        "dt=2026-08-16/export.csv": (True, date(2026, 8, 16)),
        "old/dt=2026-08-16/export.csv": (True, date(2026, 8, 16)),
        "dt=2026-02-30/export.csv": (True, None),
        "dt=latest/export.csv": (True, None),
        "dt=2026-08-16/Export.csv": (False, None),
        "dt=2026-08-16/export.csv.bak": (False, None),
        "dt=2026-08-16/export.csv\n": (False, None),
        "export.csv": (False, None),
    }
    assert (
        evaluate(
            lambda path: F.struct(
                paths.is_export_path(path), paths.extract_run_date(path)
            ),
            cases,
        )
        == cases
    )


def test_weeks_start_on_monday(evaluate):
    cases = {
        datetime(2026, 1, 4, 23, 59): datetime(2025, 12, 29),
        datetime(2026, 1, 5, 0, 0): datetime(2026, 1, 5),
        datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 2),
        datetime(1899, 12, 31, 12, 0): datetime(1899, 12, 25),
        None: None,
    }
    assert evaluate(times.week_start, cases, schemas.TIMESTAMP) == cases


def test_parses_day_first_and_iso_timestamps(evaluate):
    expected = datetime(2025, 3, 4, 19, 5)
    day_first_cases = {
        "4 MAR 2025, 19:05": expected,
        "31 Apr 2025, 19:05": None,
        "4 Mar 2025, 24:00": None,
        "": None,
    }
    iso_cases = {
        "2025-03-04 19:05:00": expected,
        "2025-03-04T19:05:00": None,
        "2025-03-04 19:05:60": None,
        "": None,
    }
    assert evaluate(times.day_first_timestamp, day_first_cases) == day_first_cases
    assert evaluate(times.iso_timestamp, iso_cases) == iso_cases


def test_normalizes_titles(evaluate):
    cases = {
        "  Bench\t Press ": "bench press",
        "DE\N{COMBINING ACUTE ACCENT}V": "d\N{LATIN SMALL LETTER E WITH ACUTE}v",
        "a\N{NO-BREAK SPACE}b": "a\N{NO-BREAK SPACE}b",
        "": "",
        None: None,
    }
    assert evaluate(titles.plain_form, cases) == cases
