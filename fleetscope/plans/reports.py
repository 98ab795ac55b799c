"""Nested report documents, one row per document, built last over the flat operators.

Each builder returns key columns and a ``document`` struct; ``sources.sinks.write_documents`` writes them
as JSON lines.  Report keys and status labels keep the dashboards' Portuguese names.  Lists inside a
document are bounded by a display's day, a company's zones or the three periods, never by the size of
the data: per-minute records (the top-process report) are one JSON line each under their company-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import hours_minutes, signed_hours_minutes, signed_percent
from fleetscope.functions.parse import minute_of, written_on
from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.operators import (
    alerts, availability, dimensions, network, offline, processes, scoring, tickets, zones,
)
from fleetscope.operators.gaps import gap_samples
from fleetscope.operators.periods import calendar_availability, row_uptime, tag_periods
from fleetscope.plans.history import KEEP_ENTRIES
from fleetscope.plans.materialize import shared
from fleetscope.sources.catalog import Tables
from fleetscope.sources.tickets import ticket_ingest

PERIOD_NAMES = {7: "semanal", 14: "duas_semanas", 30: "mensal"}
# The operations report also summarises the tickets of this window.
SUMMARY_DAYS = 30
PROJECTION_STEPS = 4
# Targets of the single-period report: availability (%) and repair time (minutes).
PERIOD_REPORT_TARGET = 99.0
PERIOD_REPORT_MTTR_TARGET = 35.0


def sorted_list(struct_col: Column, field: str) -> Column:
    """``collect_list`` of structs sorted by one field (a real date or time, never display text)."""
    return F.array_sort(F.collect_list(struct_col),
                        lambda a, b: F.when(a[field] < b[field], F.lit(-1))
                        .when(a[field] > b[field], F.lit(1)).otherwise(F.lit(0)))


def linear_projection(values: Column, clamp: bool = False, digits: int | None = None,
                      floor_zero: bool = False) -> Column:
    """Four steps of ``last + i * (last - previous)`` over an ordered array; empty with fewer than two.
    ``clamp`` keeps values in [0, 100] (exact-binary rounding), ``floor_zero`` floors counts at 0."""
    last = F.try_element_at(values, F.lit(-1))
    prev = F.try_element_at(values, F.lit(-2))

    def step(i: Column) -> Column:
        v = last + i * (last - prev)
        if clamp:
            v = F.least(F.lit(100.0), F.greatest(F.lit(0.0), v))
        if floor_zero:
            v = F.greatest(F.lit(0), v)
        if digits is not None:
            v = round_binary_exact(v, digits) if clamp else round_half_even(v, digits)
        return v

    steps = F.transform(F.sequence(F.lit(1), F.lit(PROJECTION_STEPS)), step)
    return F.filter(steps, lambda _: F.size(values) >= 2)


def last_n(values: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when there are fewer)."""
    return F.slice(values, F.greatest(F.size(values) - F.lit(n - 1), F.lit(1)), n)


def _period_name(days: Column) -> Column:
    out = None
    for d, name in PERIOD_NAMES.items():
        out = F.when(days == d, F.lit(name)) if out is None else out.when(days == d, F.lit(name))
    return out.otherwise(F.concat(days.cast("string"), F.lit("_dias")))


# --- top processes (per company-day folder, one line per display and minute) ---------------------

def report_top_processes(t: Tables) -> DataFrame:
    flat = processes.top_processes_by_display(t.telemetry_samples, t.process_samples, t.display_registry)
    proc = F.struct(F.col("rank"), F.col("pid"), F.col("process_name").alias("nomeProcesso"),
                    F.col("memory_mb").alias("usoMemoriaProcessoMB"), F.col("process_cpu_pct").alias("usoCpuProcesso"))
    rec = (flat.groupBy("company_id", "display_id", "ts")
           .agg(F.first("cpu_pct").alias("cpu"), F.first("ram_pct").alias("ram"), F.first("disk_pct").alias("disco"),
                F.first("ram_used_gb").alias("ramUsada"), sorted_list(proc, "rank").alias("processos")))
    return rec.select("company_id", F.to_date("ts").alias("day"), "display_id", "ts",
                      F.struct(F.col("display_id").alias("idDisplay"), F.date_format("ts", "dd-MM-yyyy HH:mm").alias("dataHora"),
                               "cpu", "ram", "disco", "ramUsada", "processos").alias("document"))


def company_day_documents(records: DataFrame) -> DataFrame:
    """The records of ``report_top_processes`` as one document per company and day: a list by display and minute.

    For readers that expect a single JSON file.  A company's whole day must then fit in one task, so the daily run
    writes the records themselves."""
    listed = F.sort_array(F.collect_list(F.struct("display_id", "ts", "document")))
    return records.groupBy("company_id", "day").agg(listed["document"].alias("document"))


# --- hardware (per display, its latest day) ------------------------------------------------------

def report_hardware(t: Tables) -> DataFrame:
    """Per display, its latest day: cards and CPU and RAM charts from the latest line, the day's history
    with nine readings of every line, and the day's process list, largest first (empty when there is none).
    Frequencies are in GHz and RAM in GB, as in the trusted layer."""
    tel = t.telemetry_samples
    s = (tel.select("arquivo", "linha", F.col("id_display").alias("display_id"), minute_of("data_hora").alias("ts"),
                    F.col("cpu_percentual").alias("cpu"), F.col("ram_percentual").alias("ram"),
                    F.col("disco_percentual").alias("disco"),
                    round_half_even(F.col("frequencia_atual") / F.lit(1000.0), 2).alias("freq"),
                    round_half_even(F.col("frequencia_max") / F.lit(1000.0), 2).alias("freq_max"),
                    round_half_even(F.col("ram_total") / F.lit(1024.0 ** 3), 2).alias("ram_total"),
                    F.col("temperatura_atual").alias("temp"), F.col("temperatura_alta").alias("temp_high"))
         .where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts")))
    readings = ["cpu", "ram", "disco", "freq", "freq_max", "ram_total", "temp", "temp_high"]
    last_day = s.groupBy("display_id").agg(F.to_date(F.max("ts")).alias("day"))
    # Lines meet their display's latest day by display and date, so a display's lines are not gathered;
    # lines uploaded twice count once.
    day_lines = s.join(last_day, ["display_id", "day"]).dropDuplicates(["display_id", "day", "arquivo", "linha"])
    latest = (day_lines.groupBy("display_id", "day")
              .agg(F.max_by(F.struct("ts", *readings), F.struct("ts", "arquivo", "linha")).alias("l")))
    point = F.struct(F.struct("ts", "arquivo", "linha").alias("at"), F.col("cpu").alias("cpu_porcentagem"), F.col("ram").alias("ram_porcentagem"),
                     F.col("disco").alias("disco_porcentagem"),
                     F.date_format("ts", "dd-MM-yyyy HH:mm").alias("data_hora"), F.col("freq").alias("cpu_freq"),
                     F.col("freq_max").alias("cpu_freq_max"), F.col("ram_total").alias("ram_total"),
                     F.col("temp").alias("temp_atual"), F.col("temp_high").alias("temp_alta"))
    hist = day_lines.groupBy("display_id", "day").agg(F.sort_array(F.collect_list(point)).alias("hist"))
    procs = processes.process_lines(t.process_samples).select(
        F.col("id_display").alias("display_id"), F.to_date("ts").alias("day"), "pid",
        F.col("nome").alias("nomeProcesso"), round_half_even(F.col("memoria") / F.lit(1024.0 ** 2), 2).alias("consumo_ram"),
        F.col("uso_cpu").alias("consumo_cpu"))
    plist = (procs.join(last_day, ["display_id", "day"])
             .groupBy("display_id", "day")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("consumo_ram")).alias("order"), "pid", "nomeProcesso", "consumo_ram", "consumo_cpu"))).alias("p"))
             .withColumn("p", F.transform("p", lambda x: x.dropFields("order"))))
    out = latest.join(hist, ["display_id", "day"]).join(plist, ["display_id", "day"], "left")
    when = F.date_format("l.ts", "dd-MM-yyyy HH:mm")
    empty = F.array().cast("array<struct<pid:bigint,nomeProcesso:string,consumo_ram:double,consumo_cpu:double>>")
    doc = F.struct(
        F.col("display_id").alias("idDisplay"),
        F.struct(
            F.struct(F.struct(F.col("l.cpu").alias("percentual")).alias("cpu"),
                     F.struct(F.col("l.ram").alias("percentual")).alias("ram"),
                     F.struct(F.col("l.disco").alias("percentual")).alias("disco")).alias("cards"),
            F.struct(when.alias("data_hora"), F.col("l.freq").alias("frequencia_atual"),
                     F.col("l.freq_max").alias("frequencia_max"), F.col("l.temp").alias("temperatura_atual"),
                     F.col("l.temp_high").alias("temperatura_alta")).alias("grafico_cpu"),
            F.struct(when.alias("data_hora"), F.col("l.ram").alias("consumo"),
                     F.col("l.ram_total").alias("limite")).alias("grafico_ram")).alias("dashboard"),
        F.transform("hist", lambda x: x.dropFields("at")).alias("historico_dados"),
        F.coalesce(F.col("p"), empty).alias("historico_processos"))
    return out.select("display_id", "day", doc.alias("document"))


# --- network (per company, day and display) -------------------------------------------------------

def report_network(t: Tables, day: dt.date | None = None, last_samples: DataFrame | None = None) -> DataFrame:
    """Per company, day and display: latest rates and their text, counters, diagnostics, the last hour's
    series, coverage and hourly stability.

    With ``day`` only that day's documents are built.  The day's first sample needs its predecessor, however long
    ago that was: ``last_samples`` are the stored rows of ``network.last_of_days`` to take it from.  Without
    them it is searched for in all samples."""
    tel, earlier = t.telemetry_samples, None
    if day is not None:
        earlier = network.last_before(network.last_of_days(tel) if last_samples is None else last_samples, day)
        tel = tel.where(written_on("data_hora", [day]))
    ns = network.network_samples(tel, earlier=earlier)
    if day is not None:
        ns = ns.where(F.to_date("ts") == F.lit(day))
    owner = (tel.select(F.col("id_display").alias("display_id"), F.col("id_empresa").alias("company_id"),
                        "mac", "ip", minute_of("data_hora").alias("ts"))
             .where(F.col("ts").isNotNull() & F.col("company_id").isNotNull())
             .groupBy("display_id", F.to_date("ts").alias("day"))
             .agg(F.max_by(F.struct("company_id", "mac", "ip"), "ts").alias("o")))
    ns = ns.withColumn("day", F.to_date("ts"))
    rates_ok = F.col("download_rate").isNotNull() & F.col("upload_rate").isNotNull()
    hourly = (ns.groupBy("display_id", "day", F.date_trunc("hour", "ts").alias("h"))
              .agg(F.count("*").alias("n"), F.avg("latencia").alias("lat"),
                   F.coalesce(F.sum("dropin_delta"), F.lit(0)).alias("drop")))
    hourly_list = hourly.groupBy("display_id", "day").agg(sorted_list(F.struct(
        F.col("h"), F.date_format("h", "HH:00").alias("hora"),
        round_binary_exact(F.least(F.col("n") / 60.0 * 100.0, F.lit(100.0)), 1).alias("uptime"),
        round_binary_exact(F.col("lat"), 1).alias("latenciaMedia"), F.col("drop").cast("long").alias("perdaPacotes")),
        "h").alias("estabilidade"))
    day_last = ns.groupBy("display_id", "day").agg(F.max("ts").alias("_last"))
    recent = ns.join(day_last, ["display_id", "day"]).where(F.col("ts") >= F.col("_last") - F.expr("INTERVAL 60 MINUTES"))
    series = recent.groupBy("display_id", "day").agg(sorted_list(F.struct(
        F.col("ts"), F.date_format("ts", "HH:mm:ss").alias("timestamp"),
        F.col("download_rate").alias("download_mbs"), F.col("upload_rate").alias("upload_mbs"),
        round_binary_exact(F.col("latencia"), 1).alias("latencia")), "ts").alias("fluxo"))
    kp = (ns.where(rates_ok).groupBy("display_id", "day")
          .agg(F.count("*").alias("minutes"),
               F.max_by(F.struct("ts", "download_rate", "upload_rate", "dropin_delta", "errin_delta", "latencia"), "ts").alias("k")))
    diag = (ns.groupBy("display_id", "day")
            .agg(F.max_by(F.struct("ts", "mtu", "download", "latencia", "dropin_delta", "errin_delta",
                                   *network.CONN_COLS), "ts").alias("g")))
    cov = F.least(round_binary_exact(F.col("minutes") / F.lit(1440.0) * 100.0, 1), F.lit(100.0))
    out = (diag.join(owner, ["display_id", "day"]).join(kp, ["display_id", "day"], "left")
           .join(series, ["display_id", "day"], "left").join(hourly_list, ["display_id", "day"], "left"))
    def series_of(*fields: Column) -> Column:
        return F.transform("fluxo", lambda x: F.struct(x["timestamp"].alias("timestamp"),
                                                       *[x[f].alias(f) for f in fields]))

    doc = F.struct(
        F.col("display_id").alias("idDisplay"), F.col("o.company_id").alias("idEmpresa"),
        F.col("o.mac").alias("mac"), F.col("o.ip").alias("ip"),
        F.date_format("g.ts", "dd-MM-yyyy HH:mm:ss").alias("dataHora"),
        F.struct(F.col("k.download_rate").alias("download_mbs"),
                 network.speed_text(F.col("k.download_rate")).alias("download_formatado"),
                 F.col("k.upload_rate").alias("upload_mbs"),
                 network.speed_text(F.col("k.upload_rate")).alias("upload_formatado"),
                 F.col("k.dropin_delta").alias("pacotes_descartados"), F.col("k.errin_delta").alias("erros_io"),
                 round_binary_exact(F.col("k.latencia"), 1).alias("latencia_ms")).alias("kpis"),
        series_of("download_mbs", "upload_mbs").alias("fluxoDados"),
        series_of("latencia").alias("latenciaHistorico"),
        F.struct(*[F.col(f"g.{c}").alias(c.replace("conn_", "")) for c in network.CONN_COLS]).alias("conexoes"),
        F.struct(F.col("g.mtu").alias("valor"), network.interface_type(F.col("g.mtu")).alias("tipo")).alias("mtu"),
        F.struct(cov.alias("percentual"), network.coverage_status(cov).alias("status")).alias("disponibilidade"),
        F.transform("estabilidade", lambda x: x.dropFields("h")).alias("estabilidade"),
        F.struct((F.col("g.download") > 0).alias("download_ativo"), F.col("g.dropin_delta").alias("pacotes_descartados"),
                 F.col("g.errin_delta").alias("erros_pacote"), (F.col("g.latencia") < 100).alias("latencia_ok"),
                 (F.col("g.mtu") == network.STANDARD_MTU).alias("mtu_padrao")).alias("diagnostico"))
    return out.select(F.col("o.company_id").alias("company_id"), "day", "display_id", doc.alias("document"))


# --- zones (per company, one day, with seven retained days) ----------------------------------------

def report_zones(t: Tables, day: dt.date, keep: int = KEEP_ENTRIES) -> DataFrame:
    """Per company with samples on ``day``, its zone dashboard as of that day, from all samples up to it.

    Nothing after ``day`` is read, so a document built later equals the one built on the day."""
    until = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    past = t.telemetry_samples.where(minute_of("data_hora") < until)
    zone_days = shared(zones.zone_day_status(past))
    recent = past.withColumns({"company_id": F.col("id_empresa"), "day": F.to_date(minute_of("data_hora"))}).join(
        _latest_days(zone_days, day, keep), ["company_id", "day"], "left_semi").drop("company_id", "day")
    return zone_documents(zone_days, availability.availability_hourly_zone(recent), alerts.zone_day_episodes(recent),
                          t.service_contracts, t.zone_catalog, day, keep)


def _latest_days(zone_days: DataFrame, day: dt.date, keep: int) -> DataFrame:
    """The ``keep`` latest days of every company that has samples on ``day``, the last of them."""
    latest = Window.partitionBy("company_id").orderBy(F.col("day").desc())
    return (zone_days.select("company_id", "day").distinct()
            .withColumns({"_r": F.row_number().over(latest), "_last": F.max("day").over(Window.partitionBy("company_id"))})
            .where((F.col("_r") <= keep) & (F.col("_last") == F.lit(day))).select("company_id", "day"))


def zone_documents(zone_days: DataFrame, zone_hours: DataFrame, episodes: DataFrame, contracts: DataFrame, zone_catalog: DataFrame,
                   day: dt.date, keep: int = KEEP_ENTRIES) -> DataFrame:
    """The zone dashboards of ``day`` from figures per zone and date, computed now or stored by earlier runs.

    ``zone_days``, ``zone_hours`` and ``episodes`` are rows of ``zones.zone_day_status``,
    ``availability.availability_hourly_zone`` and ``alerts.zone_day_episodes`` up to ``day``.  ``dias`` holds the
    company's ``keep`` latest days: KPIs with the critical and the stable zone, hourly zone availability by zone
    name, and each zone's status against that day's contract with its alert episodes.  ``historico7dias`` holds the
    latest daily uptimes per zone name."""
    by = ["company_id", "day"]
    kept = _latest_days(zone_days, day, keep)
    status = zones.status_of_days(zone_days.join(kept, by), contracts, zone_catalog)
    extreme = zones.extreme_zones(status, by)
    for kind in ("critical", "stable"):
        extreme = dimensions.with_zone_name(extreme, zone_catalog, f"{kind}_zone_id", f"{kind}_name")
    # Zones of a company can share a name; the higher id speaks for it, as in the history.
    hourly = (dimensions.with_zone_name(zone_hours.join(kept, by, "left_semi"), zone_catalog)
              .groupBy(*by, "zone_name", "hour").agg(F.max_by("availability", "zone_id").alias("availability"))
              .groupBy(*by, "zone_name")
              .agg(F.map_from_entries(sorted_list(F.struct("hour", "availability"), "hour")).alias("h"))
              .groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("zone_name", "h"))).alias("historico24h")))
    zone_rows = status.join(episodes, [*by, "zone_id"], "left")
    zone_entry = F.struct(
        F.col("zone_id").alias("idZona"), F.col("zone_name").alias("nomeZona"), F.col("displays").alias("totalDisplays"),
        F.col("uptime"), F.col("target").alias("metaDisponibilidade"), F.col("status"),
        F.struct(*[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in alerts.METRICS_WITH_TOTAL])
        .alias("alertas"))
    zone_map = zone_rows.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("zone_id").cast("string"), zone_entry))).alias("zonas"))
    label = F.date_format("day", "dd-MM-yyyy")
    entry = F.struct(
        label.alias("data"), F.col("company_id").alias("idEmpresa"),
        F.struct(F.col("displays").alias("totalDisplays"), F.col("zones").alias("totalZonas"),
                 F.col("zones_with_alerts").alias("zonasComAlerta"), F.col("uptime").alias("uptimeGeral"),
                 F.struct(F.col("critical_zone_id").alias("idZona"), F.col("critical_name").alias("nomeZona")).alias("zonaCritica"),
                 F.struct(F.col("stable_zone_id").alias("idZona"), F.col("stable_name").alias("nomeZona")).alias("zonaEstavel"))
        .alias("kpis"),
        "historico24h", "zonas")
    days = (zones.company_kpis(status, by).join(extreme, by).join(hourly, by, "left").join(zone_map, by, "left")
            .groupBy("company_id").agg(sorted_list(F.struct("day", label.alias("k"), entry.alias("v")), "day").alias("d"))
            .select("company_id", F.map_from_entries(F.transform("d", lambda x: F.struct(x["k"], x["v"]))).alias("dias")))
    names = dimensions.with_zone_name(zone_days.select("zone_id").distinct(), zone_catalog)
    history = (zones.zone_uptime_history(zone_days, names, keep).groupBy("company_id", "zone_name")
               .agg(sorted_list(F.struct("day", label.alias("k"), "uptime"), "day").alias("d"))
               .select("company_id", "zone_name", F.map_from_entries(F.transform("d", lambda x: F.struct(x["k"], x["uptime"]))).alias("d"))
               .groupBy("company_id").agg(F.map_from_entries(F.collect_list(F.struct("zone_name", "d"))).alias("historico7dias")))
    return days.join(history, "company_id", "left").select(
        "company_id", F.lit(day).alias("day"), F.struct("dias", "historico7dias").alias("document"))


# --- incidents (per company, one day of hourly snapshots) ------------------------------------------

def report_incidents(t: Tables, day: dt.date) -> DataFrame:
    """Hourly offline snapshots of ``day`` per company: registered and offline counts, the offline MACs,
    the change against yesterday's last snapshot, new incidents and the day-over-day incident totals.
    Written with ``write_documents(..., keys=["company_id", "day"])`` next to earlier days, the company
    folder grows by a day per run and a rerun replaces that day only."""
    tel, reg = t.telemetry_samples, t.display_registry
    snaps = offline.snapshots(tel, reg, [day])
    per_snap = (snaps.groupBy("company_id", "snapshot")
                .agg(F.count("*").alias("registered"), F.count_if("offline").alias("offline"),
                     F.array_sort(F.collect_list(F.when(F.col("offline"), F.col("mac")))).alias("macs")))
    newly = (offline.newly_offline_rows(snaps).groupBy("company_id", "snapshot").agg(F.count("*").alias("novos")))
    dod = offline.offline_day_over_day(tel, reg, day).select("company_id", "snapshot", "delta")
    inc = offline.incidents_day_over_day(tel, reg, day)
    rows = (per_snap.join(newly, ["company_id", "snapshot"], "left").join(dod, ["company_id", "snapshot"], "left")
            .join(inc, "company_id", "left"))
    # The day's last snapshot is taken at midnight and carries the next date.
    label = F.date_format("snapshot", "yyyy-MM-dd HH:mm")
    value = F.struct(
        F.to_date("snapshot").alias("Data"), F.date_format("snapshot", "HH:mm").alias("Hora"), F.col("registered").alias("quantidadeDisplays"),
        F.col("offline").alias("quantidadeOffline"), F.col("macs").alias("displaysOffline"),
        F.col("delta").alias("comparacaoQtdOff"),
        F.struct(F.col("incidents_yesterday").alias("incidentesOntem"), F.col("incidents_today").alias("incidentesHoje"),
                 F.col("difference").alias("diferenca")).alias("comparacaoDiaAnterior"),
        F.coalesce(F.col("novos"), F.lit(0)).alias("novosOffline"))
    # One document per (company, day, snapshot): a day's documents are the 24 lines of its folder, so
    # no single value holds a whole day of a large fleet's offline lists.
    return rows.select("company_id", F.lit(day).alias("day"), label.alias("snapshot"), value.alias("document"))


# --- operations (per company, three periods) -------------------------------------------------------

def _period_daily_series(samples: DataFrame) -> DataFrame:
    """Per (company, days): the current period's calendar availability per date (one day at a time),
    ascending, and its clamped projection."""
    tagged = tag_periods(samples).where(F.col("side") == "current")
    per_day = (tagged.groupBy("company_id", "days", "day", "display_id").agg(F.sum("downtime").alias("d"))
               .groupBy("company_id", "days", "day").agg(F.sum("d").alias("down"), F.count("*").alias("n")))
    per_day = per_day.withColumn("a", calendar_availability(F.col("down"), F.col("n"), 1))
    series = per_day.groupBy("company_id", "days").agg(sorted_list(F.struct("day", "a"), "day").alias("s"))
    return series.select("company_id", "days",
                         F.transform("s", lambda x: F.date_format(x["day"], "yyyy-MM-dd")).alias("labels"),
                         F.transform("s", lambda x: x["a"]).alias("real"),
                         linear_projection(F.transform("s", lambda x: x["a"]), clamp=True, digits=2).alias("projecao"))


def _ticket_windows(tk: DataFrame, now: dt.datetime) -> DataFrame:
    flow = tickets.ticket_flow(tk, now)
    mttr = tickets.ticket_mttr(tk, now).where(F.col("days") > 0)
    rank = tickets.ticket_zone_ranking(tk, now).where(F.col("days") > 0)
    return flow.join(mttr, "days").join(rank, "days")


def _company_sla(contracts: DataFrame, companies: DataFrame, now: dt.datetime) -> DataFrame:
    """(company_id, sla_minutes): the repair time that the company's valid contract allows."""
    valid = dimensions.valid_contracts(contracts, now).select("company_id", "c.sla_minutes")
    return (companies.join(valid, "company_id", "left")
            .select("company_id", F.coalesce("sla_minutes", F.lit(dimensions.DEFAULT_SLA_MINUTES)).alias("sla_minutes")))


def report_operations(t: Tables, ticket_now: dt.datetime, contract_now: dt.datetime) -> DataFrame:
    tel = t.telemetry_samples
    samples = shared(gap_samples(tel, anchor=True))
    tk = ticket_ingest(t.ticket_exports)
    facts = scoring.with_breach(scoring.company_period_facts(tel, tk, t.service_contracts, ticket_now, contract_now,
                                                             samples))
    health = scoring.health_score(facts)
    risk = scoring.operational_risk(facts)
    labels = scoring.kpi_labels(facts)
    zone_rows = zones.zone_period_metrics(tel, samples).withColumn(
        "z", F.struct(F.col("zone_id").alias("idZona"), "downtime", "availability", "availability_previous",
                      "delta", "trend", "displays", "displays_with_outage", "outages",
                      zones.recurrence_risk(F.col("outages")).alias("risco")))
    zone_lists = zone_rows.groupBy("company_id", "days").agg(sorted_list(F.col("z"), "idZona").alias("zonas"))
    sla = _company_sla(t.service_contracts, facts.select("company_id").distinct(), contract_now)
    # Whole minutes in contracts: a short list, whatever the number of companies.
    limits = {r[0] for r in t.service_contracts.select("sla").distinct().collect() if r[0] is not None}
    compliance = tickets.sla_compliance(tk, ticket_now, sorted(limits | {dimensions.DEFAULT_SLA_MINUTES}))
    f = (facts.where(F.col("rows") > 0)
         .join(health, ["company_id", "days"]).join(risk.withColumnRenamed("score", "risk_score"), ["company_id", "days"])
         .join(labels, ["company_id", "days"]).join(_period_daily_series(samples), ["company_id", "days"], "left")
         .join(zone_lists, ["company_id", "days"], "left").join(_ticket_windows(tk, ticket_now), "days", "left")
         .join(sla, "company_id").join(compliance, ["sla_minutes", "days"], "left"))
    diff = F.col("downtime") - F.col("downtime_previous")
    period = F.struct(
        F.struct(F.col("score").alias("nota"), F.col("status"), F.col("change").alias("variacao_pts"),
                 F.col("health_change_label").alias("label_variacao")).alias("saude_operacional"),
        F.struct(F.col("availability").alias("atual_pct"), F.col("target").alias("meta_pct"),
                 F.col("margin").alias("delta_meta"), F.col("target_label").alias("label_delta")).alias("uptime"),
        F.struct(F.col("downtime").alias("atual_min"), F.col("downtime_label").alias("formatado"),
                 diff.alias("variacao_min"), F.col("downtime_change_label").alias("label_variacao"),
                 F.greatest(F.lit(0), F.col("downtime") + diff).alias("projecao_min"),
                 F.col("projection_label").alias("projecao_fmt")).alias("downtime"),
        F.struct(F.col("level").alias("nivel"), F.col("days_to_breach").alias("dias_para_violacao"),
                 F.col("breach_label").alias("label")).alias("risco_operacional"),
        F.struct(F.col("mttr_mean").alias("medio_min"), F.col("mttr_min").alias("melhor_min"),
                 F.col("mttr_max").alias("pior_min"), F.col("sla_minutes").cast("double").alias("meta_min"),
                 F.struct(F.col("best_zone_id").alias("zona"), F.col("best_mttr").alias("mttr_min")).alias("melhor_zona"),
                 F.struct(F.col("worst_zone_id").alias("zona"), F.col("worst_mttr").alias("mttr_min")).alias("pior_zona")).alias("mttr"),
        F.struct(F.col("opened").alias("abertos"), F.col("closed").alias("fechados"),
                 F.col("compliance").alias("percentual_dentro_sla")).alias("incidentes"),
        F.struct("labels", "real", "projecao").alias("grafico_disponibilidade"),
        F.coalesce(F.col("zonas"), F.array()).alias("zonas"))
    summary = F.struct(F.col("opened").alias("abertos"), F.col("closed").alias("fechados"),
                       F.col("compliance").alias("percentual_dentro_sla"), F.col("mttr_mean").alias("mttr_medio_min"),
                       F.col("sla_minutes").cast("double").alias("sla_min"))
    docs = f.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(
            F.struct(_period_name(F.col("days")).alias("k"), period.alias("v")))).alias("periodos"),
        F.first(F.when(F.col("days") == SUMMARY_DAYS, summary), ignorenulls=True).alias("resumo_chamados_30_dias"))
    return docs.select("company_id", F.struct("periodos", "resumo_chamados_30_dias",
                                              F.lit(ticket_now).alias("ultima_atualizacao")).alias("document"))


# --- fortnight (one document: every zone, and the pooled ticket summary) ---------------------------

def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row, single-column aggregates into one row by union and ``first(ignorenulls)``,
    without a join."""
    names = [p.columns[0] for p in parts]
    types = {p.columns[0]: p.schema[0].dataType for p in parts}
    rows = None
    for p in parts:
        own = p.columns[0]
        part = p.select(*[F.col(n) if n == own else F.lit(None).cast(types[n]).alias(n) for n in names])
        rows = part if rows is None else rows.unionByName(part)
    return rows.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def report_fortnight(t: Tables, generated_at: dt.datetime) -> DataFrame:
    tel = t.telemetry_samples
    comp = zones.zone_fortnight_comparison(tel)
    fc = zones.zone_fortnight_forecast(comp)
    z = comp.join(fc, ["company_id", "zone_id"]).select(F.struct(
        F.col("company_id").alias("idEmpresa"), F.col("zone_id").alias("idZona"),
        (F.col("capacity") / F.lit(zones.FORTNIGHT_MINUTES)).cast("long").alias("total_displays"),
        F.col("recurrence").alias("reincidencia"), F.col("outages").alias("n_eventos_periodo"),
        F.struct(F.col("availability").alias("disponibilidade_pct"),
                 hours_minutes(F.col("down"), pad=False).alias("downtime_total")).alias("status_atual"),
        F.struct(F.col("points").alias("pontos_vs_14_dias"), F.col("trend").alias("tendencia_14_dias")).alias("saude_operacional"),
        F.struct(signed_hours_minutes(F.col("down_difference")).alias("variacao_downtime_tempo"),
                 signed_percent(F.col("delta")).alias("variacao_disponibilidade_pct")).alias("comparativo_14_dias"),
        F.struct(F.col("forecast_availability").alias("disponibilidade_estimada_pct"),
                 hours_minutes(F.col("forecast_downtime"), pad=False).alias("downtime_estimado")).alias("previsao_proximos_14_dias"),
    ).alias("z"))
    zl = z.agg(F.array_sort(F.collect_list("z"), lambda a, b: F.when(
        (a["idEmpresa"] < b["idEmpresa"]) | ((a["idEmpresa"] == b["idEmpresa"]) & (a["idZona"] < b["idZona"])), F.lit(-1))
        .when((a["idEmpresa"] == b["idEmpresa"]) & (a["idZona"] == b["idZona"]), F.lit(0)).otherwise(F.lit(1)))
        .alias("dashboard_zonas"))
    tk = ticket_ingest(t.ticket_exports)
    backlog = tickets.ticket_backlog(t.ticket_exports).select(F.struct("open", "closed").alias("backlog"))
    mttr = tickets.ticket_mttr(tk, generated_at).where(F.col("days") == 0).select(
        F.struct(F.col("mttr_mean").alias("medio"), F.col("mttr_min").alias("melhor"),
                 F.col("mttr_max").alias("pior")).alias("mttr_geral"))
    rank = tickets.ticket_zone_ranking(tk, generated_at).where(F.col("days") == 0).select(
        F.struct(F.col("best_zone_id").alias("melhor_zona"), F.col("best_mttr").alias("melhor_media"),
                 F.col("worst_zone_id").alias("pior_zona"), F.col("worst_mttr").alias("pior_media")).alias("ranking_zonas"))
    one = _one_row(zl, backlog, mttr, rank)
    jira = F.struct(F.col("backlog.open").alias("abertos"), F.col("backlog.closed").alias("fechados"),
                    "mttr_geral", "ranking_zonas")
    return one.select(F.struct(F.coalesce("dashboard_zonas", F.array()).alias("dashboard_zonas"), jira.alias("jira"),
                               F.lit(generated_at).alias("ultima_atualizacao")).alias("document"))


# --- single period (per company) ---------------------------------------------------------------------

def report_period(t: Tables, days: int, ticket_now: dt.datetime) -> DataFrame:
    """One period of ``days``: row-based uptime now and before, the daily row-based series with its
    unclamped projection, downtime comparison, health (downtime share over samples), risk (no breach
    override, ``medio`` unaccented as published) and zones (outages, risk band, outage dates and their
    projection, share of the company's all-time displays)."""
    tel = t.telemetry_samples
    tagged = tag_periods(gap_samples(tel, anchor=True), [days])
    cur = F.col("side") == "current"
    tot = (tagged.groupBy("company_id", "days")
           .agg(F.count_if(cur).alias("rows"), F.count_if(~cur).alias("rows_prev"),
                F.sum(F.when(cur, F.col("downtime")).otherwise(0)).alias("down"),
                F.sum(F.when(~cur, F.col("downtime")).otherwise(0)).alias("down_prev"),
                F.count_if(cur & F.col("is_outage")).alias("outages")))
    daily = (tagged.where(cur).groupBy("company_id", "day")
             .agg(F.count("*").alias("n"), F.sum("downtime").alias("d"))
             .withColumn("u", row_uptime(F.col("n"), F.col("d"))))
    series = (daily.groupBy("company_id").agg(sorted_list(F.struct("day", "u"), "day").alias("s"))
              .select("company_id", F.transform("s", lambda x: F.date_format(x["day"], "yyyy-MM-dd")).alias("labels"),
                      F.transform("s", lambda x: x["u"]).alias("real")))
    series = series.withColumn("projecao", linear_projection(last_n(F.col("real"), 4), digits=2))
    mttr = scoring.window_mttr(ticket_ingest(t.ticket_exports), ticket_now, [days])
    fleet = zones.company_display_counts(tel)
    per_zone = (tagged.where(cur).groupBy("company_id", "zone_id", "display_id")
                .agg(F.sum("downtime").alias("d"), F.count_if("is_outage").alias("o"))
                .groupBy("company_id", "zone_id")
                .agg(F.sum("d").cast("long").alias("downtime"), F.count("*").alias("affected"),
                     F.sum("o").cast("long").alias("outages")))
    trend = (tagged.where(cur & F.col("is_outage")).groupBy("company_id", "zone_id", "day").agg(F.count("*").alias("n"))
             .groupBy("company_id", "zone_id").agg(sorted_list(F.struct("day", "n"), "day").alias("t")))
    zrow = (per_zone.join(trend, ["company_id", "zone_id"], "left").join(fleet, "company_id")
            .withColumn("tr", F.coalesce(F.transform("t", lambda x: x["n"]), F.array().cast("array<bigint>")))
            .select("company_id", F.struct(
                F.concat(F.lit("Zona "), F.col("zone_id").cast("string")).alias("zona"),
                F.when(F.col("outages") >= 5, "alto").when(F.col("outages") >= 3, "medio").otherwise("baixo").alias("risco"),
                F.col("outages").alias("reincidencias"), F.col("downtime").alias("downtime_minutos"),
                F.struct(F.col("affected").alias("afetados"), F.col("fleet_displays").alias("total"),
                         round_binary_exact(F.col("affected") / F.col("fleet_displays") * 100.0, 2).alias("percentual"))
                .alias("displays"),
                F.struct(F.col("tr").alias("real"),
                         linear_projection(last_n(F.col("tr"), 4).cast("array<double>"), digits=2).alias("projecao")).alias("tendencia"),
                F.col("zone_id").alias("_id")).alias("z")))
    zl = zrow.groupBy("company_id").agg(sorted_list(F.col("z"), "_id").alias("zonas"))
    f = (tot.join(series, "company_id", "left").join(zl, "company_id", "left").join(mttr, "days", "left"))
    uptime = row_uptime(F.col("rows"), F.col("down"))
    uptime_prev = row_uptime(F.col("rows_prev"), F.col("down_prev"))
    share = F.col("down") / F.greatest(F.col("rows"), F.lit(1))
    score = scoring.health_points(uptime, share, F.coalesce("mttr", F.lit(0.0)), F.col("outages"))
    risk = (F.when(uptime < uptime_prev, 35).otherwise(0) + F.when(F.col("down") > F.col("down_prev"), 25).otherwise(0)
            + F.when(F.col("mttr") > F.col("mttr_previous"), 20).otherwise(0)
            + F.when(F.col("outages") >= 5, 20).otherwise(0))
    doc = F.struct(
        F.lit(days).alias("periodo_dias"),
        F.struct(
            F.struct(score.alias("nota"), scoring.health_status(score).alias("status"),
                     last_n(F.coalesce(F.col("real"), F.array().cast("array<double>")), 4).alias("tendencia")).alias("saude_operacional"),
            F.struct(uptime.alias("atual"), F.lit(PERIOD_REPORT_TARGET).alias("meta"), uptime_prev.alias("anterior")).alias("uptime"),
            F.struct(F.col("down").cast("long").alias("atual_minutos"), F.col("down_prev").cast("long").alias("anterior_minutos"),
                     (2 * F.col("down") - F.col("down_prev")).cast("long").alias("projecao_minutos")).alias("downtime"),
            F.struct(F.col("mttr").alias("atual"), F.col("mttr_previous").alias("anterior"),
                     F.lit(PERIOD_REPORT_MTTR_TARGET).alias("meta")).alias("mttr"),
            F.struct(risk.cast("int").alias("score"),
                     F.when(risk >= 70, "alto").when(risk >= 40, "medio").otherwise("baixo").alias("nivel")).alias("risco"),
        ).alias("kpis"),
        F.struct("labels", "real", "projecao").alias("grafico_disponibilidade"),
        F.coalesce(F.col("zonas"), F.array()).alias("zonas"))
    return f.select("company_id", doc.alias("document"))
