"""Batch jobs that write tables: the trusted layer with its quarantine, and owner-resolved lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetscope.operators import dimensions, ingest
from fleetscope.plans import daily_load, day_state, reports
from fleetscope.sources.catalog import Tables
from fleetscope.sources.sinks import write_documents, write_partitioned
from fleetscope.sources.tickets import ticket_ingest


def trusted_daily(telemetry: DataFrame, processes: DataFrame, out_dir: str,
                  days: Sequence[dt.date] | None = None) -> None:
    """Normalise the given file days (all when None) into ``trusted/telemetry`` and ``trusted/processes``
    partitioned by company and file day, and write rejected telemetry lines to ``quarantine``."""
    write_partitioned(ingest.normalize_telemetry(telemetry, days), f"{out_dir}/trusted/telemetry")
    write_partitioned(ingest.normalize_processes(processes, days), f"{out_dir}/trusted/processes")
    write_partitioned(ingest.quarantine(telemetry, days), f"{out_dir}/quarantine", partitions=("file_day",))


def owner_resolution(telemetry: DataFrame, registry: DataFrame, out_dir: str) -> None:
    """Lines with their registered owner, and the lines whose MAC is not registered."""
    matched, rejects = dimensions.resolve_display_owner(telemetry, registry)
    matched.write.mode("overwrite").parquet(f"{out_dir}/owned_lines")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/unregistered_lines")


def ticket_table(exports: DataFrame, out_dir: str) -> None:
    """The flat ticket table: one current row per issue key."""
    ticket_ingest(exports).write.mode("overwrite").parquet(f"{out_dir}/tickets")


def top_process_documents(tables: Tables, out_dir: str) -> None:
    """Top-process records as JSON lines under one folder per company and day."""
    write_documents(reports.report_top_processes(tables), f"{out_dir}/client/top_processes", ["company_id", "day"])


def run_day(tables: Tables, out_dir: str, state_dir: str, day: dt.date) -> None:
    """The daily run for ``day``: its files into the trusted layer, and its documents.

    Only files that landed on ``day`` or the day before are read, and stored figures of earlier dates.  Zone and
    network documents of the day before are written again, now with its late lines.  Raises FileNotFoundError if
    a feed has no file of ``day``.  A rerun leaves the same tables, state and documents."""
    daily_load.load_days(tables.telemetry_samples, tables.process_samples, out_dir, [day])
    landed, client = day_state.day_tables(tables, day), f"{out_dir}/client"
    day_state.update(landed, state_dir, day)
    for d in (day - dt.timedelta(days=1), day):
        write_documents(day_state.zone_report(tables, state_dir, d), f"{client}/zones", ["company_id", "day"])
        write_documents(day_state.network_report(landed, state_dir, d), f"{client}/network", ["company_id", "day"])
    write_documents(reports.report_incidents(landed, day), f"{client}/incidents", ["company_id", "day", "snapshot"])
    tops = reports.report_top_processes(landed)
    write_documents(tops.where(tops.day == day), f"{client}/top_processes", ["company_id", "day"])
