"""Report documents checked against the flat queries they are built from, through a JSON round trip."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.labels import hours_minutes, signed_hours_minutes
from fleetscope.plans import queries, reports
from fleetscope.sources.sinks import write_documents


def _docs(spark, df, keys, tmp_path, name):
    path = str(tmp_path / name)
    write_documents(df, path, keys)
    rows = spark.read.text(path).collect()
    assert len(rows) == df.count()
    return [json.loads(r.value) for r in rows]


def test_zone_report_matches_zone_status(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.1")
    docs = _docs(spark, queries.report_zones(spark, base), ["company_id"], tmp_path, "zones")
    status = {(r.company_id, r.zone_id): r for r in queries.zone_status(spark, base).collect()}
    kpis = {r.company_id: r for r in queries.company_kpis(spark, base).collect()}
    assert docs and len(docs) == len(kpis)
    alerts = {(r.company_id, r.zone_id, r.metric): r.episodes
              for r in queries.alert_episodes(spark, base).where(F.col("day") == F.lit(queries.REPORT_DAY)).collect()}
    entries = []
    for d in docs:
        assert 1 <= len(d["dias"]) <= 7
        assert max(dt.datetime.strptime(x, "%d-%m-%Y").date() for x in d["dias"]) == queries.REPORT_DAY
        entry = d["dias"][f"{queries.REPORT_DAY:%d-%m-%Y}"]
        entries.append(entry)
        k = kpis[entry["idEmpresa"]]
        assert entry["kpis"]["uptimeGeral"] == k.uptime and entry["kpis"]["totalZonas"] == k.zones
        for zid, z in entry["zonas"].items():
            s = status[(entry["idEmpresa"], int(zid))]
            assert (z["uptime"], z["status"], z["nomeZona"]) == (s.uptime, s.status, s.zone_name)
            assert z["alertas"]["total"] == s.alerts
            for metric, n in z["alertas"].items():
                assert n == alerts.get((entry["idEmpresa"], int(zid), metric), 0)
        for days in d["historico7dias"].values():
            assert 1 <= len(days) <= 7
            assert all(dt.datetime.strptime(x, "%d-%m-%Y").date() <= queries.REPORT_DAY for x in days)
    hourly = queries.availability_hourly_zone(spark, base).where(F.col("day") == F.lit(queries.REPORT_DAY))
    names = {r.zone_id: r.zone_name for r in queries.zone_names(spark, base).collect()}
    want = {}
    for r in hourly.collect():
        want.setdefault((r.company_id, names[r.zone_id]), {})[r.hour] = r.availability
    got = {(e["idEmpresa"], z): h for e in entries for z, h in (e["historico24h"] or {}).items()}
    assert got == want


def test_fortnight_report_matches_comparison(spark, sf_dir, tmp_path):
    df = queries.report_fortnight(spark, sf_dir).withColumn("k", F.lit(1))
    (doc,) = _docs(spark, df, ["k"], tmp_path, "fortnight")
    comp = {(r.company_id, r.zone_id): r for r in queries.zone_fortnight_comparison(spark, sf_dir).collect()}
    assert len(doc["dashboard_zonas"]) == len(comp)
    for z in doc["dashboard_zonas"]:
        c = comp[(z["idEmpresa"], z["idZona"])]
        assert z["status_atual"]["disponibilidade_pct"] == c.availability
        assert z["saude_operacional"] == {"pontos_vs_14_dias": c.points, "tendencia_14_dias": c.trend}
        assert z["reincidencia"] == c.recurrence
    backlog = queries.ticket_backlog(spark, sf_dir).collect()[0]
    assert (doc["jira"]["abertos"], doc["jira"]["fechados"]) == (backlog.open, backlog.closed)


def test_incident_report_matches_snapshots(spark, sf_dir, tmp_path):
    docs = _docs(spark, queries.report_incidents(spark, sf_dir), ["company_id", "day", "snapshot"], tmp_path, "inc")
    counts = {(r.company_id, f"{r.snapshot:%Y-%m-%d %H:%M}"): r for r in queries.offline_day_over_day(spark, sf_dir).collect()}
    newly = {}
    for r in queries.newly_offline(spark, sf_dir).collect():
        newly[(r.company_id, f"{r.snapshot:%Y-%m-%d %H:%M}")] = newly.get((r.company_id, f"{r.snapshot:%Y-%m-%d %H:%M}"), 0) + 1
    assert len(docs) == len(counts)
    rows = queries.report_incidents(spark, sf_dir).select("company_id", "snapshot", F.to_json("document").alias("j"))
    for r in rows.collect():
        d = json.loads(r.j)
        c = counts[(r.company_id, r.snapshot)]
        assert d["quantidadeOffline"] == c.offline == len(d["displaysOffline"])
        assert d["novosOffline"] == newly.get((r.company_id, r.snapshot), 0)


def test_operations_report_matches_scores(spark, sf_dir, tmp_path):
    docs = _docs(spark, queries.report_operations(spark, sf_dir), ["company_id"], tmp_path, "ops")
    health = {(r.company_id, r.days): r for r in queries.health_score(spark, sf_dir).collect()}
    avail = {(r.company_id, r.days): r for r in queries.availability_calendar(spark, sf_dir).collect()}
    names = {"semanal": 7, "duas_semanas": 14, "mensal": 30}
    rows = queries.report_operations(spark, sf_dir).select("company_id", F.to_json("document").alias("j")).collect()
    assert len(docs) == len(rows)
    for r in rows:
        d = json.loads(r.j)
        for name, p in d["periodos"].items():
            key = (r.company_id, names[name])
            assert p["saude_operacional"]["nota"] == health[key].score
            assert p["uptime"]["atual_pct"] == avail[key].availability
            assert p["downtime"]["atual_min"] == avail[key].downtime


def test_period_report_matches_row_uptime(spark, sf_dir):
    up = {r.company_id: r for r in queries.uptime_rows(spark, sf_dir).where("days = 7").collect()}
    for r in queries.report_period(spark, sf_dir).collect():
        assert r.document.kpis.uptime.atual == up[r.company_id].uptime


def test_hardware_history_keeps_every_line(spark, sf_dir):
    latest = {r.display_id: r for r in queries.latest_sample(spark, sf_dir).collect()}
    for r in queries.report_hardware(spark, sf_dir).collect():
        last = latest[r.display_id]
        cards, end = r.document.dashboard.cards, r.document.historico_dados[-1]
        assert (cards.cpu.percentual, cards.ram.percentual) == (last.cpu_pct, last.ram_pct)
        assert (end.cpu_porcentagem, end.ram_porcentagem) == (last.cpu_pct, last.ram_pct)


def test_network_report_matches_kpis_on_latest_day(spark, sf_dir):
    kpis = {r.display_id: r for r in queries.network_kpis(spark, sf_dir).collect()}
    rep = queries.report_network(spark, sf_dir)
    last = rep.groupBy("display_id").agg(F.max("day").alias("day"))
    for r in rep.join(last, ["display_id", "day"]).collect():
        k = kpis[r.display_id]
        assert r.document.kpis.download_mbs == k.download_rate
        assert r.document.kpis.download_formatado == k.download_text
        assert len(r.document.fluxoDados) == len(r.document.latenciaHistorico) <= 61


@pytest.mark.parametrize("minutes,text,signed", [(62, "1h 02min", "+1h 2min"), (0, "0h 00min", "+0h 0min"),
                                                 (-61, "-2h 59min", "-1h 1min")])
def test_duration_labels(spark, minutes, text, signed):
    row = spark.range(1).select(hours_minutes(F.lit(minutes)).alias("a"), signed_hours_minutes(F.lit(minutes)).alias("b")).collect()[0]
    assert (row.a, row.b) == (text, signed)


def test_network_report_for_one_day_equals_full_report(spark, sf_dir):
    from fleetscope.plans import reports
    from fleetscope.sources.catalog import Tables
    t = Tables(spark, sf_dir)
    full = reports.report_network(t)
    day = sorted(r.day for r in full.select("day").distinct().collect())[-2]
    one = reports.report_network(t, day)
    cols = ["company_id", "day", "display_id", F.to_json("document").alias("j")]
    assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, full.where(F.col("day") == day).select(*cols).collect()))


def test_daily_run_writes_the_day_and_reruns_cleanly(spark, data_root, tmp_path):
    import datetime as dt
    from fleetscope.plans import jobs
    from fleetscope.sources.catalog import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    day = dt.date(2026, 1, 16)
    out, state = str(tmp_path / "lake"), str(tmp_path / "state")
    for _ in range(2):
        jobs.run_day(t, out, state, day)
    for folder in ("trusted/dados", "client/zones", "client/incidents", "client/network", "client/top_processes"):
        assert os.path.isdir(os.path.join(out, folder)), folder
    zones_docs = spark.read.text(os.path.join(out, f"client/zones/company_id=*/day={day}")).count()
    assert zones_docs == queries.report_zones(spark, os.path.join(data_root, "sf0.001"), day).count()


def test_kpi_labels_follow_the_figures(spark, sf_dir):
    labels = {(r.company_id, r.days): r for r in queries.kpi_labels(spark, sf_dir).collect()}
    avail = {(r.company_id, r.days): r for r in queries.availability_calendar(spark, sf_dir).collect()}
    breach = {(r.company_id, r.days): r for r in queries.sla_breach_forecast(spark, sf_dir).collect()}
    assert labels.keys() == avail.keys()
    for key, lab in labels.items():
        down = avail[key].downtime
        assert lab.downtime_label == f"{down // 60}h {down % 60:02d}min"
        dtb = breach[key].days_to_breach
        assert lab.breach_label == ("Sem risco no período" if dtb is None else f"Em {dtb} dias no ritmo atual")
        m = breach[key].margin
        assert lab.target_label == f"{'▼' if m < 0 else '▲'} {abs(m)}% {'abaixo' if m < 0 else 'acima'} da meta"


def test_operations_report_carries_the_30_day_ticket_summary(spark, sf_dir):
    flow = {r.days: r for r in queries.ticket_flow(spark, sf_dir).collect()}[30]
    for r in queries.report_operations(spark, sf_dir).collect():
        s = r.document.resumo_chamados_30_dias
        assert (s.abertos, s.fechados) == (flow.opened, flow.closed)


def test_process_records_as_one_document_per_company_and_day(spark, data_root, tmp_path):
    records = queries.report_top_processes_documents(spark, f"{data_root}/odd")
    want = {}
    for r in records.orderBy("display_id", "ts").select("company_id", "day", F.to_json("document", {"ignoreNullFields": "false"}).alias("d")).collect():
        want.setdefault((r.company_id, r.day), []).append(json.loads(r.d))
    got = _docs(spark, reports.company_day_documents(records), ["company_id", "day"], tmp_path, "processes")
    order = lambda docs: sorted(json.dumps(d) for d in docs)
    assert want and order(got) == order(want.values())
