"""Estimates of missing readings, on small made-up tables."""

from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from helpers import data_dir
from pluvio.functions.columns import MISSING_SENTINEL
from pluvio.operators import rainfall
from pluvio.schemas import OBSERVATIONS
from pluvio.sources.tables import read_table


def table(spark, readings):
    return spark.createDataFrame([(s, "QPCP", t, None, v, 1) for s, t, v in readings], OBSERVATIONS)


def test_estimates_use_the_station_and_then_the_network(spark):
    readings = [("A", 1, 10), ("A", 2, 30), ("A", 3, MISSING_SENTINEL), ("B", 1, 50), ("C", 1, MISSING_SENTINEL), ("C", 2, None), ("A", 4, -5)]
    got = {(r.station, r.date): r.estimate for r in rainfall.fill_missing_readings(table(spark, readings)).collect()}
    assert got == {("A", 3): 20.0, ("C", 1): 30.0}


def test_estimates_are_null_only_without_any_usable_reading(spark):
    got = rainfall.fill_missing_readings(table(spark, [("A", 1, MISSING_SENTINEL)])).collect()
    assert [tuple(r) for r in got] == [("A", 1, None)]
    assert rainfall.fill_missing_readings(table(spark, [])).collect() == []


def test_error_is_measured_on_hidden_readings_only(spark):
    obs = read_table(spark, data_dir("sf0.001"), "precip_obs")
    usable = rainfall.dedup_values(rainfall.precipitation(obs)).where(rainfall.is_usable("value"))
    hidden = F.pmod(F.xxhash64("station", "date"), F.lit(rainfall.HIDDEN_EVERY)) == 0
    known, tested = defaultdict(list), defaultdict(list)
    for r in usable.select("station", "value", hidden.alias("hidden")).collect():
        (tested if r.hidden else known)[r.station].append(r.value)
    overall = median(v for values in known.values() for v in values)
    guess = {s: median(known[s]) if s in known else overall for s in tested}
    want = {s: (len(v), round(sum(abs(x - guess[s]) for x in v) / len(v), 6)) for s, v in tested.items()}
    got = {r.station: (r.hidden_readings, round(r.mean_abs_error, 6)) for r in rainfall.fill_error(obs).collect()}
    assert got == want
