"""Inputs that look nearly right: numbers, dates and records that must not be guessed at."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_wall_time
from tillroll.functions.numbers import strict_double, strict_long
from tillroll.model import analytics, quality, refine, reports, stages
from tillroll.operators.graph import connected_components, link_components
from tillroll.sources import records
from tillroll.sources.lake import Lake
from tillroll.sources.records import typed
from tillroll.sources.tables import read_or_empty
from tillroll.session import new_workspace

FACTS = ("order_id string, customer_key long, quantity int, net_amount decimal(18,2), discount_amount decimal(18,2)")


def column(spark, texts, function):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["x"] for r in rows.select("i", function(F.col("t")).alias("x")).orderBy("i").collect()]


def test_numbers_follow_the_json_grammar(spark):
    assert column(spark, ["12.50", "1e2", "NaN", "Infinity", "7f", "1.5d", "", None], strict_double) == [12.5, 100.0] + [None] * 6
    assert column(spark, ["4", "4.0", "4.5", "7L", "NaN"], strict_long) == [4, 4, None, None, None]


def test_dates_and_times_need_year_month_and_day(spark):
    assert column(spark, ["1996-5-3", "1996", "1996-5", "1990-2-30", "1996-5-30 nonsense", "1996-5-301"], lambda c: typed(c, "date")) == [
        dt.date(1996, 5, 3), None, None, None, None, None]
    assert column(spark, ["2024-05-01T10:00:00Z", "12:30", "junk"], utc_wall_time) == [dt.datetime(2024, 5, 1, 10), None, None]


def test_text_after_a_record_makes_it_unparseable(spark):
    made_up = ['{"id":4}', '{"id":4} trailing', '{"id":4},{"id":5}', '[1]', '{"id":1}] trailing', '{"id":1}]', '{"id":1},{}', '', '4', 'null',
               '{"id":1', ' {"id": 4, "dimensions": "none", "tags": 5, "meta": []} ']
    landed = spark.createDataFrame([(dt.date(2025, 1, 6), i, r) for i, r in enumerate(made_up)],
                                   "ingestion_date date, pos long, record string")
    reasons = [r["reason"] for r in records.parse(records.PRODUCT, landed).orderBy("pos").collect()]
    assert reasons == [None, *[records.UNPARSEABLE] * 10, None]


def test_no_facts_give_zero_units(spark):
    row = reports.revenue_overview(spark.createDataFrame([], FACTS)).first()
    assert (row["total_units_sold"], row["total_net_revenue"]) == (0, None)


def test_keys_that_read_alike_are_different_keys(spark, monkeypatch):
    monkeypatch.setitem(quality.KEYS, "pairs", [("a", "b")])
    table = spark.createDataFrame([("1|2", "3"), ("1", "2|3"), ("x", "y"), ("x", "y")], "a string, b string")
    assert [(r["key_value"], r["occurrences"]) for r in quality.key_violations("pairs", table).collect()] == [("x|y", 2)]


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(700)] + [(900, 901), (950, 950)], "a long, b long")
    found = {r["node"]: r["component"] for r in link_components(chain, "a", "b").collect()}
    assert set(found[i] for i in range(701)) == {0} and (found[901], found[950]) == (900, 950)
    shared = spark.createDataFrame([(i, f"t{i // 2}") for i in range(9)] + [(i, f"s{(i + 1) // 2}") for i in range(9)], "i long, t string")
    assert {r["component"] for r in connected_components(shared, "i", "t").collect()} == {0}


def test_a_date_whose_records_all_fail_loses_its_old_rows(spark):
    lake, day = Lake(spark, new_workspace(spark, "lake")), dt.date(2025, 1, 6)
    schema = "ingestion_date date, landing_id long, pos long, record string"
    for text, left in (('{"id": 1, "price": 2}', 1), ('{"id": 1, "price": "NaN"}', 0)):
        for entity in stages.ENTITIES:
            lake.write_bronze(entity, day, spark.createDataFrame([(day, 1, 1, text)], schema))
        stages.refine_dates(lake, [day])
        assert lake.read_silver("products", [day]).count() == left


def test_only_a_missing_path_counts_as_never_written(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "t"), "a int").count()
