"""Band boundaries, rounding rules and small series built by hand."""

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.operators import gaps, scoring
from fleetscope.operators.availability import availability_span
from fleetscope.sources.catalog import TELEMETRY_SAMPLES


def _telemetry(spark, minutes, day="10-01-2026", display=1, cpu=None):
    rows = []
    for i, m in enumerate(minutes):
        row = {f.name: None for f in TELEMETRY_SAMPLES.fields}
        row.update(arquivo=f"raw/dados_AA_{day.replace('-', '_')}_gw000.csv", linha=i + 2,
                   data_hora=f"{day} {m // 60:02d}:{m % 60:02d}:00", id_empresa=1, id_display=display, id_zona=1,
                   mac="AA", ip="10.0.0.1")
        if cpu is not None:
            row["cpu_percentual"] = cpu[i]
        rows.append(row)
    return spark.createDataFrame(rows, TELEMETRY_SAMPLES)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.001,)], "x double")
    got = df.select(round_half_even("x", 2).alias("a"), round_binary_exact("x", 2).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(2.68, 2.67), (0.12, 0.12), (-0.0, -0.0)]


def test_downtime_and_span(spark):
    t = _telemetry(spark, [0, 1, 3, 6])
    d = [r.downtime for r in gaps.downtime_gaps(t).orderBy("ts").collect()]
    assert d == [0, 0, 0, 2]
    assert availability_span(t).collect()[0].availability == 66.67
    t2 = _telemetry(spark, [0, 10])
    assert gaps.downtime_gaps(t2).agg(F.sum("downtime")).collect()[0][0] == 9


def test_alert_runs(spark):
    # Made-up CPU readings: a null ends a run, a violating first sample counts.
    t = _telemetry(spark, [0, 1, 2, 3, 4, 5], cpu=[50.0, 60.0, 49.0, 70.0, None, 80.0])
    s = gaps.gap_samples(t, alerts=True)
    assert s.where("cpu_start").count() == 3


def test_alert_run_crossing_bucket(spark):
    # A run spanning the hour boundary is one episode; the bucket summary carries the flag across.
    t = _telemetry(spark, [58, 59, 60, 61], cpu=[90.0, 90.0, 90.0, 10.0])
    assert gaps.gap_samples(t, alerts=True).where("cpu_start").count() == 1
    g = gaps.downtime_gaps(_telemetry(spark, [50, 65])).orderBy("ts").collect()
    assert [r.gap_minutes for r in g] == [None, 15]


def test_health_bands(spark):
    df = spark.createDataFrame([(99.0, 0.01, 35.0, 0), (89.0, 0.06, 121.0, 6)],
                               "a double, s double, m double, o long")
    pts = [r[0] for r in df.select(scoring.health_points(F.col("a"), F.col("s"), F.col("m"), F.col("o"))).collect()]
    assert pts == [100, 19]
    st = [r[0] for r in df.select(scoring.health_status(F.lit(100))).collect()]
    assert st[0] == "saudável"


def test_risk_overrides(spark):
    df = spark.createDataFrame([(0, 3), (0, 7), (0, 8), (0, None), (40, 2)], "s int, d long")
    got = [r[0] for r in df.select(scoring.risk_level(F.col("s"), F.col("d"))).collect()]
    assert got == ["alto", "médio", "baixo", "baixo", "alto"]


def test_empty_period_is_full_availability(spark):
    from fleetscope.operators.periods import calendar_availability
    df = spark.createDataFrame([(0, 0, 7), (10, 1, 1)], "down long, n long, d int")
    got = [r[0] for r in df.select(calendar_availability(F.col("down"), F.col("n"), F.col("d"))).collect()]
    assert got == [100.0, 99.31]


def test_trend_projection_floor(spark):
    from fleetscope.operators.periods import company_outage_projection
    # Two outage dates: 5 outages then 3 (one sample each minute with gaps of 3 minutes).
    day1 = _telemetry(spark, [0, 3, 6, 9, 12, 15], day="09-01-2026")
    day2 = _telemetry(spark, [0, 3, 6, 9], day="10-01-2026")
    out = company_outage_projection(day1.unionByName(day2)).orderBy("step").collect()
    # Day 2's first sample closes the overnight silence, so it is an outage too: counts 5 then 4.
    assert [r.value for r in out] == [3, 2, 1, 0]


def _rows_with(spark, minutes, day="10-01-2026", **cols):
    rows = []
    for i, m in enumerate(minutes):
        row = {f.name: None for f in TELEMETRY_SAMPLES.fields}
        row.update(arquivo=f"raw/dados_AA_{day.replace('-', '_')}_gw000.csv", linha=i + 2,
                   data_hora=f"{day} {m // 60:02d}:{m % 60:02d}:00", id_empresa=1, id_display=1, id_zona=1,
                   mac="AA", ip="10.0.0.1", boot_time="1, 2, 3")
        for c, values in cols.items():
            row[c] = values[i]
        rows.append(row)
    return spark.createDataFrame(rows, TELEMETRY_SAMPLES)


def test_hourly_span_charges_a_gap_to_its_closing_hour(spark):
    from fleetscope.operators.availability import availability_hourly_display
    got = {r.hour: r.availability for r in availability_hourly_display(_rows_with(spark, [0, 70, 71])).collect()}
    assert got == {"00h": 100.0, "01h": -6750.0}


def test_trailing_hour_keeps_both_ends(spark):
    from fleetscope.operators.network import trailing_hour_series
    got = sorted(r.label for r in trailing_hour_series(_rows_with(spark, [0, 1, 61], latencia=[1.0, 2.25, 3.0])).collect())
    assert got == ["00:01:00", "01:01:00"]


def test_rates_divide_the_level_and_deltas_reset(spark):
    from fleetscope.operators.network import network_samples
    mb = 1024 * 1024
    t = _rows_with(spark, [0, 1, 2, 3], download=[60 * mb, 120 * mb, 0, 0], upload=[0, 0, 0, 0],
                   dropin=[5, 8, 2, 4], errin=[0, 0, 0, 0])
    rows = network_samples(t).orderBy("ts").collect()
    assert [r.download_rate for r in rows][:2] == [0.0, 2.0]
    assert [r.dropin_delta for r in rows] == [0, 3, 0, 2]


def test_sla_compliance_boundary(spark):
    from fleetscope.operators.tickets import ticket_sla_compliance
    now = dt.datetime(2026, 1, 24)
    created = now - dt.timedelta(days=1)
    tickets = spark.createDataFrame(
        [("A", 1, created, created + dt.timedelta(minutes=45)), ("B", 1, created, created + dt.timedelta(minutes=46))],
        "ticket string, zone_id long, created timestamp, resolved timestamp")
    got = {r.days: r.compliance for r in ticket_sla_compliance(tickets, now, 45).collect()}
    assert got == {7: 50.0, 14: 50.0, 30: 50.0}


def test_retention_across_new_year_drops_the_oldest(spark):
    from fleetscope.plans.history import retained_company_days
    days = [dt.date(2025, 12, 27) + dt.timedelta(days=i) for i in range(8)]
    t = None
    for d in days:
        part = _rows_with(spark, [600], day=d.strftime("%d-%m-%Y"))
        t = part if t is None else t.unionByName(part)
    got = sorted(r.day for r in retained_company_days(t).collect())
    assert got == days[1:]
