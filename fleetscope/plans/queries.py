"""Named queries over a folder of landed tables.

Each function takes a session and the folder that holds the tables (``telemetry_samples.parquet`` ...)
and returns a DataFrame; nothing is collected.  The operators they call take DataFrames, so the same
logic runs over trusted tables, JDBC dimensions or any other source.  Queries that depend on a
reporting moment take it as a keyword argument; the defaults are the moments the standard reports use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import (
    alerts, availability, dimensions, faults, gaps, ingest, network, offline, periods, processes, scoring, sketches,
    statements, tickets, usage, zones,
)
from fleetscope.plans import daily_load as loads
from fleetscope.plans import history, incident_runs, reports, revisions, ticket_log
from fleetscope.session import new_folder
from fleetscope.sources import raw_csv
from fleetscope.sources import tickets as ticket_source
from fleetscope.sources.catalog import Tables

# Reporting moments of the standard daily reports.
REPORT_DAY = dt.date(2026, 1, 10)
CONTRACT_MOMENT = dt.datetime(2026, 1, 10, 12, 0, 0)
TICKET_MOMENT = dt.datetime(2026, 1, 24, 0, 0, 0)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    # Sample times are zone-less wall-clock times; the session zone must not shift them.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


# --- gaps and periods -------------------------------------------------------------------------

def downtime_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps.downtime_gaps(_t(spark, base_dir).telemetry_samples)


def outage_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return gaps.outage_episodes(_t(spark, base_dir).telemetry_samples)


def period_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.period_split(_t(spark, base_dir).telemetry_samples)


def availability_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.availability_calendar(_t(spark, base_dir).telemetry_samples)


def uptime_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.uptime_rows(_t(spark, base_dir).telemetry_samples)


def downtime_period_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.downtime_period_comparison(_t(spark, base_dir).telemetry_samples)


def availability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.availability_daily(_t(spark, base_dir).telemetry_samples)


def uptime_rows_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.uptime_rows_daily(_t(spark, base_dir).telemetry_samples)


def trend_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.company_outage_projection(_t(spark, base_dir).telemetry_samples)


# --- span availability and alerts -------------------------------------------------------------

def availability_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability.availability_span(_t(spark, base_dir).telemetry_samples)


def availability_hourly_display(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability.availability_hourly_display(_t(spark, base_dir).telemetry_samples)


def availability_hourly_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability.availability_hourly_zone(_t(spark, base_dir).telemetry_samples)


def display_daily_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability.display_daily_health(_t(spark, base_dir).telemetry_samples)


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_episodes(_t(spark, base_dir).telemetry_samples)


# --- zones ------------------------------------------------------------------------------------

def zone_status(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = _t(spark, base_dir)
    return zones.zone_status(t.telemetry_samples, t.service_contracts, t.zone_catalog, day)


def company_kpis(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return zones.company_kpis(zone_status(spark, base_dir, day))


def extreme_zones(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return zones.extreme_zones(zones.zone_day_status(_t(spark, base_dir).telemetry_samples, day))


def zone_recurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_recurrences(_t(spark, base_dir).telemetry_samples)


def zone_outage_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_outage_trend(_t(spark, base_dir).telemetry_samples)


def zone_period_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_period_metrics(_t(spark, base_dir).telemetry_samples)


def zone_fortnight_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_fortnight_comparison(_t(spark, base_dir).telemetry_samples)


def zone_fortnight_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_fortnight_forecast(zone_fortnight_comparison(spark, base_dir))


def zone_fleet_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return zones.zone_fleet_share(_t(spark, base_dir).telemetry_samples)


# --- dimensions -------------------------------------------------------------------------------

def resolve_display_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    matched, _ = dimensions.resolve_display_owner(t.telemetry_samples, t.display_registry)
    return matched


def active_contract(spark: SparkSession, base_dir: str, now: dt.datetime = CONTRACT_MOMENT) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.active_contract(t.service_contracts, t.telemetry_samples, now)


def contract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.contract_terms(t.service_contracts, t.telemetry_samples)


def zone_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.zone_names(t.zone_catalog, t.telemetry_samples)


def registry_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.registry_reconciliation(t.telemetry_samples, t.display_registry)


# --- network ----------------------------------------------------------------------------------

def reboot_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.reboot_flags(_t(spark, base_dir).telemetry_samples)


def network_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.network_rates(_t(spark, base_dir).telemetry_samples)


def counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.counter_deltas(_t(spark, base_dir).telemetry_samples)


def latest_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.latest_sample(_t(spark, base_dir).telemetry_samples)


def trailing_hour_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.trailing_hour_series(_t(spark, base_dir).telemetry_samples)


def sample_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.sample_coverage(_t(spark, base_dir).telemetry_samples)


def hourly_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.hourly_stability(_t(spark, base_dir).telemetry_samples)


def network_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.network_diagnostics(_t(spark, base_dir).telemetry_samples)


def network_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.network_kpis(_t(spark, base_dir).telemetry_samples)


def display_reboots_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.display_reboots_daily(_t(spark, base_dir).telemetry_samples)


# --- ingest -----------------------------------------------------------------------------------

def normalize_telemetry_daily(spark: SparkSession, base_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    return ingest.normalize_telemetry(_t(spark, base_dir).telemetry_samples, days).drop("file_day")


def normalize_processes_daily(spark: SparkSession, base_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    return ingest.normalize_processes(_t(spark, base_dir).process_samples, days).drop("file_day")


def quarantine_bad_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.quarantine(_t(spark, base_dir).telemetry_samples).drop("file_day")


def minute_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest.minute_bucket(t.telemetry_samples, t.process_samples)


def dedupe_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.dedupe_samples(_t(spark, base_dir).telemetry_samples)


def late_sample_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.late_sample_audit(_t(spark, base_dir).telemetry_samples)


# --- processes --------------------------------------------------------------------------------

def top_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    return processes.top_processes(_t(spark, base_dir).process_samples).select(
        "mac", "ip", "ts", "rank", "pid", "process_name", "memory_mb")


def telemetry_process_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return processes.telemetry_process_join(t.telemetry_samples, t.process_samples)


def report_top_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return processes.top_processes_by_display(t.telemetry_samples, t.process_samples, t.display_registry)


# --- tickets ----------------------------------------------------------------------------------

def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_source.ticket_ingest(_t(spark, base_dir).ticket_exports)


def ticket_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tickets(spark, base_dir)


def ticket_flow(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return tickets.ticket_flow(_tickets(spark, base_dir), now)


def ticket_mttr(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return tickets.ticket_mttr(_tickets(spark, base_dir), now)


def ticket_sla_compliance(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT,
                          sla_minutes: int = 45) -> DataFrame:
    return tickets.ticket_sla_compliance(_tickets(spark, base_dir), now, sla_minutes)


def ticket_zone_ranking(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return tickets.ticket_zone_ranking(_tickets(spark, base_dir), now)


def ticket_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.ticket_backlog(_t(spark, base_dir).ticket_exports)


# --- offline snapshots ------------------------------------------------------------------------

def offline_displays(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = _t(spark, base_dir)
    return offline.offline_displays(t.telemetry_samples, t.display_registry, day)


def newly_offline(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = _t(spark, base_dir)
    return offline.newly_offline(t.telemetry_samples, t.display_registry, day)


def offline_day_over_day(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = _t(spark, base_dir)
    return offline.offline_day_over_day(t.telemetry_samples, t.display_registry, day)


def incidents_day_over_day(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = _t(spark, base_dir)
    return offline.incidents_day_over_day(t.telemetry_samples, t.display_registry, day)


# --- scores -----------------------------------------------------------------------------------

def _facts(spark: SparkSession, base_dir: str, ticket_now: dt.datetime, contract_now: dt.datetime) -> DataFrame:
    t = _t(spark, base_dir)
    return scoring.company_period_facts(t.telemetry_samples, ticket_source.ticket_ingest(t.ticket_exports),
                                        t.service_contracts, ticket_now, contract_now)


def health_score(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return scoring.health_score(_facts(spark, base_dir, now, CONTRACT_MOMENT))


def sla_breach_forecast(spark: SparkSession, base_dir: str, now: dt.datetime = CONTRACT_MOMENT) -> DataFrame:
    return scoring.sla_breach_forecast(_facts(spark, base_dir, TICKET_MOMENT, now))


def operational_risk(spark: SparkSession, base_dir: str, ticket_now: dt.datetime = TICKET_MOMENT,
                     contract_now: dt.datetime = CONTRACT_MOMENT) -> DataFrame:
    return scoring.operational_risk(_facts(spark, base_dir, ticket_now, contract_now))


def kpi_labels(spark: SparkSession, base_dir: str, ticket_now: dt.datetime = TICKET_MOMENT,
               contract_now: dt.datetime = CONTRACT_MOMENT) -> DataFrame:
    return scoring.kpi_labels(_facts(spark, base_dir, ticket_now, contract_now))


# --- history and sketches ---------------------------------------------------------------------

def daily_snapshot_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.retained_company_days(_t(spark, base_dir).telemetry_samples)


def zone_uptime_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return zones.zone_uptime_history(zones.zone_day_status(t.telemetry_samples),
                                     dimensions.zone_names(t.zone_catalog, t.telemetry_samples))


def latency_quantiles_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.latency_quantiles_hourly(_t(spark, base_dir).telemetry_samples)


def active_displays_daily_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.active_displays_daily_approx(_t(spark, base_dir).telemetry_samples)


# --- reports ----------------------------------------------------------------------------------

def report_top_processes_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_top_processes(_t(spark, base_dir))


def report_hardware(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_hardware(_t(spark, base_dir))


def report_network(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_network(_t(spark, base_dir))


def report_zones(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return reports.report_zones(_t(spark, base_dir), day)


def report_incidents(spark: SparkSession, base_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return reports.report_incidents(_t(spark, base_dir), day)


def report_operations(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return reports.report_operations(_t(spark, base_dir), now, CONTRACT_MOMENT)


def report_fortnight(spark: SparkSession, base_dir: str, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return reports.report_fortnight(_t(spark, base_dir), now)


def report_period(spark: SparkSession, base_dir: str, days: int = 7, now: dt.datetime = TICKET_MOMENT) -> DataFrame:
    return reports.report_period(_t(spark, base_dir), days, now)


# --- costs, forecasts and shared faults ---------------------------------------------------------

def data_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.data_volume_daily(_t(spark, base_dir).telemetry_samples)


def disk_full_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.disk_full_forecast(_t(spark, base_dir).telemetry_samples)


def process_footprint_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.process_footprint_daily(_t(spark, base_dir).process_samples)


def monthly_contract_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return statements.monthly_contract_statement(t.telemetry_samples, t.service_contracts)


def zone_blackouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return faults.zone_blackouts(_t(spark, base_dir).telemetry_samples)


def shared_fault_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return faults.shared_fault_pairs(_t(spark, base_dir).telemetry_samples)


def outage_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return faults.outage_evidence(_t(spark, base_dir).telemetry_samples)


def outage_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return faults.outage_tickets(t.telemetry_samples, t.ticket_exports)


# --- loads --------------------------------------------------------------------------------------

def daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed files into a trusted layer in a new shared folder; the account of every day."""
    t, out_dir = _t(spark, base_dir), new_folder(spark, "daily-load")
    loads.load_days(t.telemetry_samples, t.process_samples, out_dir)
    return loads.day_accounts(spark, out_dir)


def raw_upload_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_csv.upload_records(_t(spark, base_dir).raw_uploads)


# --- histories that daily jobs keep -------------------------------------------------------------

def availability_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily availability as the run of each landing day published it, and every later correction."""
    tel, store = _t(spark, base_dir).telemetry_samples, new_folder(spark, "revisions")
    days = ingest.for_file_days(tel, None).where("file_day is not null").select("file_day").distinct().orderBy("file_day").collect()
    for row in days:
        revisions.publish(tel, store, row.file_day)
    return revisions.read_revisions(spark, store)


def offline_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline displays at every finished run of the incident job, against earlier runs."""
    t, store = _t(spark, base_dir), new_folder(spark, "incident-runs")
    runs = t.job_runs.where("job = 'incidents' and finished_at is not null").select(F.unix_micros("started_at")).distinct().collect()  # the scheduler's log
    epoch = dt.datetime(1970, 1, 1)
    incident_runs.record(t.telemetry_samples, t.display_registry, [epoch + dt.timedelta(microseconds=r[0]) for r in runs], store)
    return incident_runs.run_history(spark, store)


def contract_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.contract_timeline(_t(spark, base_dir).service_contracts)


def ticket_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state each field-service ticket went through and how long it was valid."""
    store = new_folder(spark, "tickets")
    ticket_log.add_search(_t(spark, base_dir).ticket_changes, store)
    return ticket_log.read_history(spark, store)


def ticket_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and closed field-service tickets at the end of every date since the first search."""
    first, last = _t(spark, base_dir).ticket_changes.agg(F.to_date(F.min("fetched_at")), F.to_date(F.max("fetched_at"))).first()
    return ticket_log.backlog_daily(ticket_history(spark, base_dir), first, last)
