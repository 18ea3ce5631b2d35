"""Tests for column expressions. The malformed and mis-encoded strings are synthetic test data."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from obscube.functions.arithmetic import clip_lower, finite_or_null, formula
from obscube.functions.calendar import daylight_hours
from obscube.functions.text import parse_decimal_degrees, is_blank, parse_timestamp
from tests.builders import configured, day, make_df, collect_column

POSITIONS = {
    "41.5": 41.5,
    "  -4.15e1 ": -41.5,
    "41°22'48\"N": 41.38,
    "2º11′24″W": -2.19,
    "41Â°22’48’’S": -41.38,
    "41Âº 22‘ 48“ N (handheld)": 41.38,
    "41°30.0'": 41.5,
    "41°30''S": -41.5,
    "41°30's": 41.5,
    **dict.fromkeys(
        ["41°N", "-41°22'", "41,5", "41.5d", "1e999", "NaN", "٤١", "see log", ""]
    ),
}
TIMES = {
    "2025-01-14": datetime(2025, 1, 14),
    " 2025-01-14T09:05 ": datetime(2025, 1, 14, 9, 5),
    "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
    **dict.fromkeys(
        [
            "2025-02-30",
            "14/01/2025",
            "2025-01-14 24:00",
            "2025-01-14T09:05Z",
            "2025-01",
            "now",
            "",
        ]
    ),
}


def evaluate(spark, schema, inputs, expression):
    df = make_df(spark, f"n int, {schema}", ((n, *row) for n, row in enumerate(inputs)))
    return collect_column(df.withColumn("result", expression), "result", "n")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_coordinates_or_returns_null(either_mode):
    parsed = evaluate(
        either_mode, "text string", zip(POSITIONS), parse_decimal_degrees(col("text"))
    )
    assert parsed == pytest.approx(list(POSITIONS.values()))


def test_parses_timestamps_or_returns_null(either_mode):
    assert evaluate(
        either_mode, "text string", zip(TIMES), parse_timestamp(col("text"))
    ) == list(TIMES.values())


def test_parses_timestamps_with_custom_format(spark):
    day_first_expr = parse_timestamp(col("text"), "dd/MM/yyyy HH:mm")
    parsed = evaluate(
        spark, "text string", zip(["10/03/2024 02:30", "soon"]), day_first_expr
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), None]


def test_is_blank_matches_null_empty_and_whitespace(spark):
    assert evaluate(
        spark, "text string", zip([None, "", "\u3000\n", " x"]), is_blank(col("text"))
    ) == [1, 1, 1, 0]


def test_finite_or_null_preserves_finite_values_exactly(spark):
    numbers = [1.7e308, -5e-324, 0.1, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, "x double", zip(numbers), finite_or_null(col("x"))) == [
        *numbers[:3],
        None,
        None,
        None,
        None,
    ]


def test_clip_lower_preserves_nulls(spark):
    assert evaluate(
        spark, "x double", zip([-1.0, None, 3.0]), clip_lower(col("x"), 2.0)
    ) == [2.0, None, 3.0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1 / a", [None, None, -0.25, None]),
        ("a / 2", [0.0, 5e-13, -2.0, None]),
        ("-a ** 2 + +1", [1.0, 1.0, -15.0, None]),
        ("a ** -0.5", [None, 1e6, None, None]),
        ("(a ** 0.5) ** 0", [1.0, 1.0, None, None]),
        ("7", [7.0] * 4),
    ],
)
def test_formula_returns_null_when_undefined(spark, text, expected):
    assert evaluate(
        spark, "a double", zip([0.0, 1e-12, -4.0, None]), formula(text, ["a"])
    ) == pytest.approx(expected)


@pytest.mark.parametrize("text", ["b + 1", "exp(a)", "a.real", "a % 2", "'a'", "a +"])
def test_formula_rejects_unsupported_syntax_and_unknown_channels(spark, text):
    with pytest.raises(ValueError):
        formula(text, ["a"])


def test_daylight_hours_at_equator_and_polar_latitudes(spark):
    points = [
        (0.0, day(0)),
        (0.0, day(265)),
        (70.0, day(171)),
        (70.0, day(354)),
        (-70.0, day(171)),
        (90.0, day(171)),
    ]
    hours = evaluate(
        spark,
        "lat double, time timestamp_ntz",
        points,
        daylight_hours(col("lat"), col("time")),
    )
    assert hours == pytest.approx([12, 12, 24, 0, 0, 24])
