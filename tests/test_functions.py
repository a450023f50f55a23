"""Edge-case tests for column expressions."""

import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from pumpledger.functions.calendar import (
    date_literal,
    add_days_clamped,
    utc_day,
    utc_midnight,
)
from pumpledger.functions.casts import to_coordinate, to_day, to_feed_time, to_price
from pumpledger.functions.fields import optional_field
from pumpledger.functions.json_text import is_json_value
from pumpledger.functions.money import pence_to_pounds
from pumpledger.functions.postcodes import postcode_area, postcode_district
from tests.support.rows import make_df, values


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a ``text`` column and maps each input to its result."""

    def evaluate_expression(expression, inputs):
        df = make_df(spark, "text string", [(text,) for text in inputs])
        return dict(values(df.withColumn("result", expression)))

    return evaluate_expression


def test_only_exact_zero_sentinel_parses_as_null_price(evaluate):
    expected = {"0": None, "0.0": 0, " 0": 0, "00": 0, None: None}
    assert evaluate(to_price("text"), expected) == expected


def test_to_price_rounds_half_away_from_zero_and_returns_null_on_overflow(evaluate):
    expected = {
        "139.9005": Decimal("139.901"),
        "-139.9005": Decimal("-139.901"),
        "139.9004" + "9" * 60: Decimal("139.900"),
        "0" * 60 + "1": 1,
        "9999999.9994": Decimal("9999999.999"),
        "9999999.9995": None,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    assert evaluate(to_price("text"), expected) == expected


@pytest.mark.parametrize("read", [to_price, to_coordinate])
def test_numeric_casts_return_null_for_malformed_or_non_finite_input(evaluate, read):
    inputs = [
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "\t1",
        "1\n",
        "١٢٣",
        "0x1p3",
        "1_000",
        "139,9",
        "",
        "1e400",
        "-1e400",
    ]
    assert evaluate(read("text"), inputs) == dict.fromkeys(inputs)


def test_numeric_casts_match_python_on_random_strings(evaluate):
    rng = Random(1)
    inputs = {
        "".join(rng.choices("0011259..eE+- ", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }
    numeric = [
        text
        for text in inputs
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
    ]
    coordinates = {text: float(text) for text in numeric if math.isfinite(float(text))}
    prices = {
        text: Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for text, number in coordinates.items()
        if abs(number) < 1e7 and text != "0"
    }
    assert (
        evaluate(to_coordinate("text"), inputs) == dict.fromkeys(inputs) | coordinates
    )
    assert evaluate(to_price("text"), inputs) == dict.fromkeys(inputs) | prices


def test_to_day_requires_valid_date_in_exact_format(evaluate):
    invalid = [
        "2023_02_29",
        "2024-02-29",
        "2024_2_9",
        " 2024_02_29",
        "2024_02_29\n",
        "0000_01_01",
        "None",
    ]
    expected = {
        "2024_02_29": date(2024, 2, 29),
        "0224_01_01": date(224, 1, 1),
        **dict.fromkeys(invalid),
    }
    assert evaluate(to_day("text"), expected) == expected


def test_to_feed_time_parses_as_utc_and_requires_valid_time_in_exact_format(evaluate):
    invalid = [
        "31/04/2024 09:00:00",
        "01/04/2024 24:00:00",
        "01/04/2024 09:00:60",
        "1/4/2024 09:00:00",
    ]
    expected = {
        "01/04/2024 23:59:59": datetime(2024, 4, 1, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys(invalid),
    }
    assert evaluate(to_feed_time("text"), expected) == expected


def test_date_and_timestamp_conversions_use_utc(evaluate):
    days = {
        "2024-03-01T23:59:59.999999Z": date(2024, 3, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    midnights = {"2024-03-01": datetime(2024, 3, 1, tzinfo=UTC)}
    assert evaluate(utc_day("timestamp(text)"), days) == days
    assert evaluate(utc_midnight("date(text)"), midnights) == midnights


def test_date_helpers_handle_min_and_max_dates(evaluate):
    assert (add_days_clamped(date.min, -1), add_days_clamped(date.max, 1)) == (
        date.min,
        date.max,
    )
    for day in (date.min, date.max, None):
        assert evaluate(date_literal(day), [""]) == {"": day}


def test_pence_to_pounds_rounds_half_away_from_zero(evaluate):
    expected = {
        "138.5": Decimal("1.39"),
        "141.499": Decimal("1.41"),
        "-0.5": Decimal("-0.01"),
        None: None,
    }
    assert evaluate(pence_to_pounds(to_price("text")), expected) == expected


def test_postcode_district_ignores_case_and_spaces(evaluate):
    districts = {
        "tn22 5dl": "TN22",
        " T N225DL ": "TN22",
        "N1 1AA": "N1",
        "N 1AA": None,
        "éa1 2bc": "éA1",
        None: None,
    }
    areas = {"TN22": "TN", "W1A": "W", "1A": None}
    assert evaluate(postcode_district(col("text")), districts) == districts
    assert evaluate(postcode_area(col("text")), areas) == areas


def test_is_json_value_requires_single_well_formed_value(evaluate):
    valid = ["{}", " [1, {}]\n", "null", "-1.5e3", '"text"', "true"]
    invalid = [
        None,
        "",
        " ",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        '"a\nb"',
        '{"a": [1',
    ]
    assert evaluate(is_json_value("text"), valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_optional_field_returns_typed_null_when_missing(spark):
    df = make_df(
        spark,
        "station struct<prices: struct<E10: double>>",
        [({"prices": {"E10": 139.9}},)],
    )
    paths = (
        "station.prices.E10",
        "station.prices.B7",
        "station.prices.E10.deeper",
        "other",
    )
    selected_df = df.select(
        *(optional_field(df, path, "string") for path in paths)
    ).toDF(*"abcd")
    assert values(selected_df) == [("139.9", None, None, None)]
