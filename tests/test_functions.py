"""Column expressions against brute-force Python equivalents."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import age_segment, date_key, date_of_key, full_name, is_valid_date_key, monday_week_number, to_decimal
from tillroll.functions.numbers import breaks_double, breaks_long, strict_long


def test_monday_week_number_matches_strftime(spark):
    start = dt.date(1999, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(0, 366 * 6)]
    days += [dt.date(2020, 1, 1), dt.date(2020, 6, 15), dt.date(2023, 1, 1), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: r[1] for r in df.select("d", monday_week_number(F.col("d"))).collect()}
    assert all(got[d] == int(d.strftime("%W")) for d in days)
    assert [got[dt.date(2020, 1, 1)], got[dt.date(2020, 6, 15)], got[dt.date(2023, 1, 1)], got[dt.date(2024, 12, 30)]] == [0, 24, 0, 53]


def test_date_keys_round_trip_and_validity(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (20241301,), (19991231,), (None,), (0,)], "k int")
    rows = df.select(date_of_key(F.col("k")), is_valid_date_key(F.col("k"))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 2, 29), None, None, dt.date(1999, 12, 31), None, None]
    assert [r[1] for r in rows] == [True, False, False, True, False, False]
    back = spark.createDataFrame([(dt.date(2025, 8, 4),)], "d date").select(date_key(F.col("d"))).first()[0]
    assert back == 20250804


def test_half_up_decimals_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (10.0,), (-1.005,), (None,)], "x double")
    rows = df.select(to_decimal(F.col("x"), 18, 2), to_decimal(F.col("x"), 3, 2)).collect()
    assert [r[0] for r in rows] == [Decimal("1.01"), Decimal("2.68"), Decimal("10.00"), Decimal("-1.01"), None]
    assert rows[2][1] is None


def test_age_segments_and_names(spark):
    ages = [None, 24, 25, 39, 40, 54, 55]
    df = spark.createDataFrame([(a,) for a in ages], "age long")
    got = [r[0] for r in df.select(age_segment(F.col("age"))).collect()]
    assert got == ["Unknown", "Gen Z (<25)", "Millennial (25-39)", "Millennial (25-39)", "Gen X (40-54)",
                   "Gen X (40-54)", "Boomer+ (55+)"]
    names = spark.createDataFrame([("Ana", None), ("Ana", "Lee")], "f string, l string").select(
        full_name(F.col("f"), F.col("l"))).collect()
    assert [r[0] for r in names] == [None, "Ana Lee"]


def test_whole_numbers_in_any_notation(spark):
    whole = {"0": 0, "-0": 0, "42": 42, " 42 ": 42, "42\n": 42, "4.0": 4, "1e3": 1000, "999999999999999999": 10**18 - 1,
             "-999999999999999999": 1 - 10**18, "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
             "007": None, "+5": None, "4.5": None, "7f": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in whole], "t string").select(
        "t", strict_long(F.col("t")), breaks_long(F.col("t")), breaks_double(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == whole
    assert [r[2] for r in rows] == [t is not None and n is None for t, n in whole.items()]
    assert {r[0] for r in rows if r[3]} == {"007", "+5", "7f", "NaN", ""}
