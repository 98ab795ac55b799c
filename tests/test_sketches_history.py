import datetime as dt
import os

import duckdb

from fleetscope.plans import history, queries


def test_active_displays_within_tolerance(spark, sf_dir):
    got = {(r.company_id, r.day): r.displays for r in queries.active_displays_daily_approx(spark, sf_dir).collect()}
    exact = duckdb.sql(f"""
        SELECT id_empresa, CAST(strptime(substr(data_hora, 1, 10), '%d-%m-%Y') AS DATE) d, count(DISTINCT id_display)
        FROM '{sf_dir}/telemetry_samples.parquet'
        WHERE id_empresa IS NOT NULL AND length(data_hora) >= 16 GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for c, d, n in exact:
        assert abs(got[(c, d)] - n) <= max(1, 0.05 * n)


def test_latency_quantiles_rank_bound(spark, sf_dir):
    rows = queries.latency_quantiles_hourly(spark, sf_dir).collect()
    values = duckdb.sql(f"""
        WITH l AS (SELECT DISTINCT arquivo, linha, id_empresa c, id_zona z, latencia v,
                   date_trunc('hour', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'),
                                               try_strptime(data_hora, '%d-%m-%Y %H:%M'))) h
                   FROM '{sf_dir}/telemetry_samples.parquet')
        SELECT c, z, h, list(v ORDER BY v) FROM l
        WHERE h IS NOT NULL AND c IS NOT NULL AND z IS NOT NULL AND v >= 0 AND CAST(v AS VARCHAR) != 'nan'
        GROUP BY ALL""").fetchall()
    exact = {(c, z, h): vs for c, z, h, vs in values}
    assert len(rows) == len(exact)
    for r in rows:
        vs = exact[(r.company_id, r.zone_id, r.hour)]
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_history_job_matches_closed_form_and_reruns(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    tel = queries._t(spark, base).telemetry_samples
    zc = queries._t(spark, base).zone_catalog
    days = sorted(r.day for r in queries.daily_snapshot_retention(spark, base).select("day").distinct().collect())
    state = str(tmp_path / "state")
    # Start a little before the retained window so that trimming happens, and rerun one day.
    first = days[0] - dt.timedelta(days=3)
    run_days = [first + dt.timedelta(days=i) for i in range((days[-1] - first).days + 1)]
    for d in run_days + [run_days[-2]]:
        history.run_zone_history_day(spark, tel, zc, state, d)
    got = history.read_state(spark, os.path.join(state, "company_snapshots"), history.COMPANY_SNAPSHOT_SCHEMA)
    want = queries.daily_snapshot_retention(spark, base)
    assert sorted(map(tuple, got.select("company_id", "day").collect())) == sorted(map(tuple, want.collect()))
    zgot = history.read_state(spark, os.path.join(state, "zone_uptime"), history.ZONE_UPTIME_SCHEMA)
    zwant = queries.zone_uptime_history(spark, base)
    assert sorted(map(tuple, zgot.collect())) == sorted(map(tuple, zwant.collect()))


def test_unlisted_state_version_is_ignored(spark, tmp_path):
    # A run that stopped after writing its data but before listing it must not be read.
    state = str(tmp_path / "s")
    schema = "k long, day date"
    good = spark.createDataFrame([(1, dt.date(2026, 1, 1))], schema)
    history.write_state(spark, state, good)
    spark.createDataFrame([(2, dt.date(2026, 1, 2))], schema).write.parquet(os.path.join(state, "v00000002"))
    assert [tuple(r) for r in history.read_state(spark, state, schema).collect()] == [(1, dt.date(2026, 1, 1))]
    history.write_state(spark, state, good.union(spark.createDataFrame([(3, dt.date(2026, 1, 3))], schema)))
    assert sorted(r.k for r in history.read_state(spark, state, schema).collect()) == [1, 3]
