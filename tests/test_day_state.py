"""Documents that daily runs build from one day's files and stored state, against those built from all samples."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from fleetscope.plans import day_state, reports
from fleetscope.sources.catalog import DISPLAY_REGISTRY, PROCESS_SAMPLES, SERVICE_CONTRACTS, TELEMETRY_SAMPLES, ZONE_CATALOG, Tables

FIRST = dt.date(2026, 1, 1)


def lines(days):
    """Made-up lines of four displays.  The last minutes of a day land a day late, one display is silent for days."""
    draw = random.Random(5)
    for day in range(days):
        for display in range(4):
            for minute in sorted(draw.sample(range(1440), 12)) + [1438, 1439]:
                if display == 3 and 0 < day < days - 1:
                    continue
                at = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=day, minutes=minute)
                landed = at + dt.timedelta(days=minute >= 1438)
                yield dict.fromkeys(TELEMETRY_SAMPLES.fieldNames()) | dict(
                    arquivo=f"raw/dados_AA_{landed:%d_%m_%Y}_gw000.csv", linha=day * 10_000 + minute, data_hora=f"{at:%d-%m-%Y %H:%M}", id_empresa=1 + display % 2,
                    id_display=display, id_zona=display % 3, mac=f"M{display}", ip="10.0.0.1", boot_time=f"{day // 2}, 1, 1", latencia=draw.uniform(1, 40), cpu_percentual=draw.uniform(0, 99),
                    download=draw.randrange(10**9), upload=draw.randrange(10**9), dropin=day * 1440 + minute, errin=0, mtu=1500)


def contents(documents):
    """The documents without the order of keys, which is not fixed."""
    rows = documents.select("company_id", "day", F.to_json("document")).collect()
    return sorted(((r[0], r[1], json.loads(r[2])) for r in rows), key=lambda r: (r[0], r[2].get("idDisplay", 0)))


def test_daily_runs_build_what_all_samples_give(spark, tmp_path):
    days, keep, state = 5, 2, str(tmp_path / "state")
    all_lines = spark.createDataFrame(list(lines(days)), TELEMETRY_SAMPLES).cache()
    contracts = [(1, 99.0, 30, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 1))]
    tables = Tables(spark, "").replaced(
        telemetry_samples=all_lines, process_samples=spark.createDataFrame([], PROCESS_SAMPLES), zone_catalog=spark.createDataFrame([(1, "Hall"), (2, "Hall")], ZONE_CATALOG),
        service_contracts=spark.createDataFrame(contracts, SERVICE_CONTRACTS), display_registry=spark.createDataFrame([], DISPLAY_REGISTRY))
    for n in range(days):
        day = FIRST + dt.timedelta(days=n)
        landed = day_state.day_tables(tables, day)
        for _ in range(1 + (n == 2)):  # one run is repeated
            day_state.update(landed, state, day, keep)
        if n == days - 1:
            known = all_lines.where(F.to_date(F.regexp_extract("arquivo", r"_(\d\d_\d\d_\d{4})_", 1), "dd_MM_yyyy") <= F.lit(day))
            full = tables.replaced(telemetry_samples=known)
            for d in (day - dt.timedelta(days=1), day):
                assert contents(day_state.zone_report(tables, state, d, keep)) == contents(reports.report_zones(full, d, keep)) != []
                assert contents(day_state.network_report(landed, state, d)) == contents(reports.report_network(full).where(F.col("day") == F.lit(d))) != []
