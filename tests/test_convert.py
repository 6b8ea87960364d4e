import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.calendar import (
    date_from_id,
    date_id,
    floor_to_minutes,
    season_of,
)
from starmart.operators.conform import conform, unconvertible_columns
from starmart.schema import DATE, INT, STRING, TIMESTAMP, record
from tests.support import make_df, collect_sorted, setting

# This time falls in the session time zone's daylight saving gap.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30)

CONVERSIONS = {
    ("string", "int"): [
        ("102", 102),
        (" 102.0 ", 102),
        ("-4", -4),
        ("102.5", None),
        ("", None),
        ("n/a", None),
        ("2147483648", None),
    ],
    ("string", "bigint"): [
        ("9007199254740993", 2**53 + 1),
        ("9007199254740993.0", 2**53 + 1),
    ],
    ("double", "int"): [
        (12.0, 12),
        (0.5, None),
        (3e9, None),
        (math.nan, None),
        (math.inf, None),
    ],
    ("bigint", "int"): [(7, 7), (2**31, None)],
    ("double", "double"): [(0.5, 0.5), (math.nan, None), (math.inf, math.inf)],
    ("float", "double"): [(0.5, 0.5), (math.nan, None)],
    ("string", "double"): [("1.5", 1.5), ("1e2", 100.0), ("NaN", None), ("1d", None)],
    ("double", "string"): [(2024.0, "2024"), (6.5, "6.5"), (math.nan, None)],
    ("array<string>", "string"): [
        (["paint", "fastbreak"], "paint|fastbreak"),
        ([], ""),
    ],
    ("double", "boolean"): [(0.0, False), (2.0, True), (math.nan, None)],
    ("string", "date"): [
        ("2024-10-22T22:30:00-04:00", dt.date(2024, 10, 22)),
        ("2024-10-22", dt.date(2024, 10, 22)),
        ("2023-02-29", None),
        ("2024", None),
        ("TBD", None),
    ],
    ("string", "timestamp_ntz"): [
        ("2024-03-10T02:30:00Z", DST_GAP_TIMESTAMP),
        ("2024-03-10T02:30:00.3-04:00", DST_GAP_TIMESTAMP.replace(microsecond=300_000)),
        ("2024-03-10", None),
        ("2024-03-10T24:00:00", None),
        ("2024-03-10T02:30:00Z\n", None),
        ("now", None),
    ],
    ("timestamp", "timestamp_ntz"): [
        (DST_GAP_TIMESTAMP.replace(tzinfo=dt.timezone.utc), DST_GAP_TIMESTAMP)
    ],
    ("timestamp_ntz", "date"): [(DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP.date())],
    ("array<struct<b:double,c:int>>", "array<struct<a:int,b:int>>"): [
        ([{"b": 2.0, "c": 3}, None], [(None, 2), None])
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("source, target", CONVERSIONS)
def test_conform_casts_to_target_type(spark, source, target, ansi):
    inputs, expected = zip(*CONVERSIONS[source, target], (None, None))
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        converted_df = conform(
            make_df(spark, f"v {source}", *zip(inputs)),
            StructType.fromDDL(f"v {target}"),
        )
        assert converted_df.dtypes == [("v", target)]
        assert tuple(row.v for row in converted_df.collect()) == expected


def test_conform_matches_by_name_and_fills_missing_columns_with_null(spark):
    df = make_df(spark, "extra int, `b.c` string, a double", (9, "2", 1.0))
    assert collect_sorted(conform(df, record(**{"a": INT, "b.c": INT, "d": DATE}))) == [
        (1, 2, None)
    ]


def test_strict_conform_error_includes_column_and_value(spark):
    schema = record(score=INT, wins=INT)
    missing_values_df = make_df(spark, "score string, wins double", (None, math.nan))
    assert collect_sorted(conform(missing_values_df, schema, strict=True)) == [
        (None, None)
    ]
    with pytest.raises(Exception, match="score.*n/a"):
        conform(make_df(spark, "score string", ("n/a",)), schema, strict=True).collect()


def test_unconvertible_columns_ignores_missing_values(spark):
    rows = [("", 0.5, "x"), (None, math.nan, ""), ("1", 2.0, None)]
    df = make_df(spark, "a string, b double, c string", *rows)
    unconvertible_expr = unconvertible_columns(
        df, record(a=INT, b=INT, c=STRING, d=TIMESTAMP)
    )
    assert [row[0] for row in df.select(unconvertible_expr).collect()] == [
        ["a", "b"],
        [],
        [],
    ]


def test_calendar_arithmetic(spark):
    dates_df = make_df(
        spark, "day date", (dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)
    )
    day = F.col("day")
    assert collect_sorted(
        dates_df.select(date_id(day), season_of(day), date_from_id(date_id(day)) == day)
    ) == [
        (20240630, 2023, True),
        (20240701, 2024, True),
    ]
    timestamps_df = make_df(
        spark,
        "at timestamp_ntz",
        (DST_GAP_TIMESTAMP.replace(minute=44, second=59),),
        (None,),
    )
    assert collect_sorted(timestamps_df.select(floor_to_minutes(F.col("at"), 15))) == [
        (None,),
        (DST_GAP_TIMESTAMP,),
    ]
