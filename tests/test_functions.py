"""Tests for column expressions. All names and malformed strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, IntegerType

from salesmill.functions import csv_fields, dates, money, text
from salesmill.session import temporary_settings
from tests.support import make_df


def evaluate(spark, column_fn, cases, input_type="string"):
    """Apply ``column_fn`` to each input in ``cases`` and return an input-to-result mapping."""
    df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    return dict(df.select("given", column_fn(col("given"))).collect())


def test_title_case_splits_on_spaces_only(spark):
    cases = {
        " mary-jane o'NEIL ": "Mary-jane O'neil",
        "HP": "Hp",
        "\tÉVA  ли": "\téva  Ли",
        "": "",
    }
    assert evaluate(spark, text.title, cases) == cases


def test_code_keeps_tabs_and_non_breaking_spaces_that_label_strips(spark):
    raw_text = " \tîle\N{NO-BREAK SPACE} "
    assert evaluate(spark, text.code, [raw_text]) == {
        raw_text: "\tÎLE\N{NO-BREAK SPACE}"
    }
    assert evaluate(spark, text.label, [raw_text]) == {raw_text: "ÎLE"}


def test_is_known_is_false_only_for_null_and_exact_placeholder(spark):
    cases = {None: False, "Unknown": False, "unknown": True, "Unknown ": True, "": True}
    assert evaluate(spark, text.is_known, cases) == cases


def test_means_are_rounded_once_and_half_away_from_zero(spark):
    cases = [
        ("50.01", 2, "25.01"),
        ("-50.01", 2, "-25.01"),
        ("100.00", 20_001, "0.00"),
        ("50000000000.00", 10**13 + 1, "0.00"),
        ("50000000000.00", 10**13, "0.01"),
        ("19999999999999999.98", 2, "9999999999999999.99"),
        ("1.00", 0, None),
    ]
    df = make_df(
        spark,
        "total decimal(28,2), n long",
        [(Decimal(total), n) for total, n, _ in cases],
    )
    means = [row[0] for row in df.select(money.rounded_mean("total", "n")).collect()]
    assert means == [mean and Decimal(mean) for _, _, mean in cases]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_iso_date_parses_only_valid_dates_in_exact_format(spark, ansi):
    invalid = [
        "2023-02-29",
        "2021-3-4",
        " 2021-03-04",
        "2021-03-04\n",
        "2021-03-04 10:00",
        "2021",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys([*invalid, "0000-01-01", "", None]),
    }
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, dates.iso_date, cases) == cases


def test_hour_start_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 59, 59, 999999)
    cases = {dst_gap_timestamp: datetime(2024, 3, 10, 2)}
    assert evaluate(spark, dates.hour_start, cases, "timestamp_ntz") == cases


def test_split_fields_requires_well_formed_quoting(spark):
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","","say ""hi""",': ["a,b", "", 'say "hi"', ""],
        '"' + '""' * 100_000 + '"': ['"' * 100_000],
        **dict.fromkeys(['"open', 'in"side', '"a"b', ' "a"', '"a" ,b', '"""']),
    }
    assert evaluate(spark, csv_fields.split_fields, cases) == cases


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "١"],
        ),
        (
            DecimalType(4, 2),
            {"-99.9": Decimal("-99.9")},
            ["100", "1.", ".5", "1.005", "1e1"],
        ),
        (DateType(), {"2025-01-31": date(2025, 1, 31)}, ["2025-02-31", "31/01/2025"]),
    ],
)
def test_try_cast_text_returns_null_for_malformed_or_out_of_range_values(
    spark, data_type, valid, invalid
):
    cases = valid | dict.fromkeys(invalid)
    assert (
        evaluate(spark, lambda field: csv_fields.try_cast_text(field, data_type), cases)
        == cases
    )
