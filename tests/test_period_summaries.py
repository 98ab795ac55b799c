"""Figures from stored summaries, against those from all samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import periods, zones
from fleetscope.plans import period_summaries
from fleetscope.sources.catalog import TELEMETRY_SAMPLES
from tests.test_histories import DAY, lines

FIGURES = [periods.availability_calendar, periods.uptime_rows, periods.downtime_period_comparison, periods.availability_daily,
           periods.uptime_rows_daily, zones.zone_period_metrics, zones.zone_fortnight_comparison]


@pytest.fixture(scope="module")
def telemetry(spark):
    """Forty days of made-up lines, some of them late, with several samples in one minute and silences over days."""
    minutes = [(day * 1440 + m, d, d % 2) for day in range(40) for d in range(4) for m in (3 * d, 3 * d + 1, 3 * d + 1, 671, 672, 673, 675, 1439)
               if (day * 7 + m + d) % 5 and not (d == 2 and 10 < day < 20)]
    minutes.append((39 * 1440 + 672, 0, 0))  # the latest samples lie within an hour that periods then cut
    minutes = [x for x in minutes if x[0] <= 39 * 1440 + 672]
    late = {i for i, (m, d, z) in enumerate(minutes) if m % 1440 == 1439 and d != 1}
    return spark.createDataFrame(lines(minutes, late), TELEMETRY_SAMPLES).repartition(3).cache()


@pytest.fixture(scope="module")
def stored(spark, telemetry, tmp_path_factory):
    """Runs out of order, one of them repeated."""
    store = str(tmp_path_factory.mktemp("summaries"))
    split = DAY + dt.timedelta(days=20)
    landed = F.to_date(F.regexp_extract("arquivo", r"_(\d\d_\d\d_\d{4})_", 1), "dd_MM_yyyy")
    for day in (split, DAY + dt.timedelta(days=3), split):
        period_summaries.record(telemetry, store, day)
    days = [split, DAY + dt.timedelta(days=3)]
    period_summaries.summarise(telemetry.where(~landed.isin(days))).write.parquet(f"{store}/run={DAY}")
    return period_summaries.pieces(period_summaries.read(spark, store)).cache()


@pytest.mark.parametrize("figures", FIGURES, ids=lambda f: f.__name__)
def test_summaries_give_the_figures_of_all_samples(telemetry, stored, figures):
    want = figures(telemetry)
    got = figures(None, stored)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(got.collect()) == sorted(want.collect()) != []


def test_an_hour_is_at_most_two_rows(stored):
    hours = stored.groupBy("company_id", "zone_id", "display_id", F.date_trunc("hour", "ts")).count()
    assert hours.agg(F.max("count")).first()[0] == 2


def test_without_samples(spark):
    none = spark.createDataFrame([], TELEMETRY_SAMPLES)
    assert periods.availability_calendar(None, period_summaries.pieces(period_summaries.summarise(none))).count() == 0
