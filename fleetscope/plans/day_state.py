"""What daily runs keep of each date, so that a day's documents need that day's files and no earlier ones.

A run reads the files of its day and of the day before, whose last samples may have landed late.  It renews the
stored figures of both dates and builds both dates' documents from them.  State is versioned (see ``history``):
a stopped run changes nothing, and a repeated one leaves the same state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import alerts, availability, network, zones
from fleetscope.operators.ingest import for_file_days
from fleetscope.plans import reports
from fleetscope.plans.history import KEEP_ENTRIES, read_state, upsert_and_trim, write_state
from fleetscope.sources.catalog import Tables

_ZONE_DAY = "company_id bigint, zone_id bigint, day date, "
#: Per stored table: its columns, what a row's latest dates are kept for, and how the figures are computed.
STORED = {
    "zone_days": (_ZONE_DAY + "displays bigint, uptime double, alerts bigint", ("company_id", "zone_id"), zones.zone_day_status),
    "zone_hours": (_ZONE_DAY + "hour string, availability double", ("company_id", "zone_id"), availability.availability_hourly_zone),
    "zone_episodes": (_ZONE_DAY + "cpu bigint, ram bigint, disk bigint, latency bigint, total bigint", ("company_id", "zone_id"), alerts.zone_day_episodes),
    "last_samples": ("display_id bigint, day date, ts timestamp, arquivo string, linha bigint, boot_time string, download bigint, upload bigint, dropin bigint, "
                     "errin bigint, latencia double, mtu bigint, conn_established int, conn_listen int, conn_time_wait int, conn_close_wait int, conn_syn_sent int",
                     ("display_id",), network.last_of_days),
}


def day_tables(tables: Tables, day: dt.date) -> Tables:
    """``tables`` with the lines that landed on ``day`` or the day before, chosen by file name in the scan."""
    days = [day - dt.timedelta(days=1), day]
    return tables.replaced(telemetry_samples=for_file_days(tables.telemetry_samples, days).drop("file_day"),
                           process_samples=for_file_days(tables.process_samples, days).drop("file_day"))


def update(landed: Tables, state_dir: str, day: dt.date, keep: int = KEEP_ENTRIES) -> None:
    """Renew the stored figures of ``day`` and the date before from ``landed`` (see ``day_tables``).

    One date more than the ``keep`` that documents show is kept, for those of the date before."""
    days = [day - dt.timedelta(days=1), day]
    for name, (schema, keys, figures) in STORED.items():
        path = os.path.join(state_dir, name)
        today = figures(landed.telemetry_samples).where(F.col("day").isin(days)).select(*(c.split()[0] for c in schema.split(", ")))
        write_state(landed.spark, path, upsert_and_trim(read_state(landed.spark, path, schema), today, keys, *days, keep=keep + 1))


def stored(tables: Tables, state_dir: str, name: str) -> DataFrame:
    """A stored table as the last finished run left it."""
    return read_state(tables.spark, os.path.join(state_dir, name), STORED[name][0])


def zone_report(tables: Tables, state_dir: str, day: dt.date, keep: int = KEEP_ENTRIES) -> DataFrame:
    """``reports.report_zones`` of ``day`` from stored figures alone."""
    figures = (stored(tables, state_dir, name).where(F.col("day") <= F.lit(day)) for name in ("zone_days", "zone_hours", "zone_episodes"))
    return reports.zone_documents(*figures, tables.service_contracts, tables.zone_catalog, day, keep)


def network_report(landed: Tables, state_dir: str, day: dt.date) -> DataFrame:
    """``reports.report_network`` of ``day`` from landed lines and stored last samples."""
    return reports.report_network(landed, day, stored(landed, state_dir, "last_samples"))
