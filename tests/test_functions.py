from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions import clock, draws, text
from shoptrail.workspace import create_local_df
from tests.support import BASE_EPOCH_S

LONGS = st.integers(-(2**63), 2**63 - 1)


def evaluate(spark, column_fn, values, data_type="long"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@given(values=st.lists(LONGS, min_size=20))
@example(values=[-(2**63), -86_401, -86_400, -1, 0, 86_399, 86_400, 2**63 - 1])
def test_days_and_buckets_use_floor_division(spark, values):
    origin = min(values)
    assert evaluate(spark, clock.day_no, values) == [
        value // 86_400 for value in values
    ]
    buckets = evaluate(spark, lambda ts: clock.bucket_since(ts, origin, 84_600), values)
    assert buckets == [(value - origin) // 84_600 for value in values]


def test_add_seconds_does_not_overflow(spark):
    assert evaluate(spark, lambda ts: clock.add_seconds(ts, 10), [0, 2**63 - 5]) == [
        10,
        2**63 - 1,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_weekday_and_hour_match_python_datetime(spark, zone):
    timestamps = [
        BASE_EPOCH_S - 1,
        BASE_EPOCH_S,
        BASE_EPOCH_S + 200 * 86_400,
        -27_113,
        0,
        2_090_172_800,
    ]
    datetimes = [datetime.fromtimestamp(ts, ZoneInfo(zone)) for ts in timestamps]
    assert evaluate(spark, lambda ts: clock.day_of_week(ts, zone), timestamps) == [
        d.weekday() for d in datetimes
    ]
    assert evaluate(spark, lambda ts: clock.hour_of_day(ts, zone), timestamps) == [
        d.hour for d in datetimes
    ]


def test_integers_are_parsed_strictly(spark):
    valid = {
        " +12 ": 12,
        "-007": -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "",
        " ",
        "+",
        "+-1",
        "1-",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "٣",
        '"1"',
        "9223372036854775808",
        None,
    ]
    assert evaluate(spark, text.parse_integer, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_numbers_are_parsed_strictly(spark):
    valid = {" 1. ": 1.0, "+.5": 0.5, "-2E-1": -0.2, "3": 3.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1,5",
        "0x1p3",
        "?",
        "1e",
        "e1",
        "1.2.3",
        "--1",
        "1e1.5",
    ]
    assert evaluate(spark, text.parse_number, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_weighted_choice_never_samples_zero_weight_outcomes(spark):
    choice = draws.weighted_choice(["id"], {"a": 0, "b": 3, "c": 1, "d": 0})
    assert {row[0] for row in spark.range(500).select(choice).collect()} == {"b", "c"}


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        draws.weighted_choice(["id"], weights)
