"""Traffic, disk, programs, contract statements and shared faults: against SQL and on small built fleets."""

import datetime as dt

import pandas as pd
import pytest

from fleetscope.operators import faults, faults_sql, usage, usage_sql
from fleetscope.plans import queries
from fleetscope.sources.catalog import TELEMETRY_SAMPLES, TICKET_EXPORTS
from tests.oracle import duck
from tests.test_worked_answers import at, line

CASES = {
    "data_volume_daily": usage_sql.DATA_VOLUME_DAILY_SQL,
    "disk_full_forecast": usage_sql.DISK_FULL_FORECAST_SQL,
    "process_footprint_daily": usage_sql.PROCESS_FOOTPRINT_DAILY_SQL,
    "monthly_contract_statement": faults_sql.MONTHLY_CONTRACT_STATEMENT_SQL,
    "zone_blackouts": faults_sql.ZONE_BLACKOUTS_SQL,
    "outage_tickets": faults_sql.OUTAGE_TICKETS_SQL,
    "shared_fault_pairs": faults_sql.SHARED_FAULT_PAIRS_SQL,
    "outage_evidence": faults_sql.OUTAGE_EVIDENCE_SQL,
}
KEYS = {"data_volume_daily": 2, "disk_full_forecast": 1, "process_footprint_daily": 3, "monthly_contract_statement": 2,
        "zone_blackouts": 3, "outage_tickets": 2, "shared_fault_pairs": 3, "outage_evidence": 2}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got, want = getattr(queries, name)(spark, base).toPandas(), duck(CASES[name], base)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    key = list(got.columns[: KEYS[name]])
    got, want = (d.sort_values(key).reset_index(drop=True) for d in (got, want))
    for column in got.columns:
        a, b = (pd.to_datetime(d[column]) if column in ("day", "month") else d[column] for d in (got, want))
        if a.dtype == float or b.dtype == float:  # sums differ in their last digits
            assert a.astype(float).tolist() == pytest.approx(b.astype(float).tolist(), rel=1e-9, nan_ok=True), column
        else:
            assert [None if pd.isna(x) else str(x) for x in a] == [None if pd.isna(x) else str(x) for x in b], column


def telemetry(spark, lines):
    return spark.createDataFrame(lines, TELEMETRY_SAMPLES)


def test_blackout_spans_changing_displays(spark):
    """Display 1 is silent in minutes 1-9, display 2 in 5-19, display 3 in 9-29; two are silent from 5 to 19."""
    rows = [line(at(m), display=d) for d, a, b in ((1, 0, 10), (2, 4, 20), (3, 8, 30)) for m in (a, b)]
    found = faults.zone_blackouts(telemetry(spark, rows)).collect()
    assert [(r.started_at, r.minutes, r.displays, r.displays_at_once) for r in found] == [(at(5), 15, 3, 3)]


def test_volume_continues_after_midnight_and_restarts_at_boot(spark):
    night = dt.timedelta(days=1)
    rows = [line(at(0), upload=5, download=None), line(at(9), upload=9), line(at(0) + night, upload=12),
            line(at(1) + night, upload=3, boot_time="2, 0, 1"), line(at(2) + night, upload=99, boot_time=None)]
    found = usage.data_volume_daily(telemetry(spark, rows)).orderBy("day").collect()
    assert [(r.sent_bytes, r.received_bytes) for r in found] == [(9, 0), (6, 0)]


def test_disk_forecast(spark):
    night = dt.timedelta(days=1)
    rows = [line(at(0), disco_usado=10, total_disco=100), line(at(0) + night, disco_usado=30, total_disco=100),
            line(at(0), display=2, disco_usado=10, total_disco=100), line(at(0), display=3, disco_usado=100, total_disco=100),
            line(at(0), display=4)]
    found = usage.disk_full_forecast(telemetry(spark, rows)).orderBy("display_id").collect()
    assert [(r.display_id, r.growth, r.days_left) for r in found] == [(1, 20.0, 3.5), (2, None, None), (3, None, 0.0)]


def test_tickets_of_an_outage(spark):
    """An outage from 10:00 to 12:00 local time, 13:00 to 15:00 UTC.  The tickets are made up."""
    def issue(key, created, resolved=None):
        text = lambda t: t and f"2026-01-{t}:00.000+0000"
        return {"id": key, "key": key, "fields": {"created": text(created), "resolutiondate": text(resolved), "description": "Zona: 1"}}

    issues = [issue("A", "09T08:00"), issue("B", "09T08:00", "10T12:59"), issue("C", "10T13:00", "10T14:00"),
              issue("D", "10T13:00"), issue("E", "10T15:01"), issue("F", "10T14:00", "10T12:00"), issue("G", "09T08:00", "10T13:00")]
    exports = spark.createDataFrame([(1, at(0), 0, 50, 7, issues)], TICKET_EXPORTS)
    found = faults.outage_tickets(telemetry(spark, [line(at(600)), line(at(720)), line(at(721), zone=None)]), exports).collect()
    assert [(r.raised, r.open, r.first_ticket) for r in found] == [(3, 4, "C")]


def test_shared_faults_of_a_display_that_moved(spark):
    """Display 1 is silent in minutes 1-9 in zone 1 and 10-19 in zone 2; display 2 in 5-14 and 17-29, elsewhere."""
    rows = [line(at(m), display=d, zone=z) for d, z, a, b in ((1, 1, 0, 10), (1, 2, 9, 20), (2, 3, 4, 15), (2, 3, 16, 30)) for m in (a, b)]
    found = faults.shared_fault_pairs(telemetry(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 13, 29, 13 / 29, 2)]


def test_evidence_of_an_outage(spark):
    nan = float("nan")
    rows = [line(at(0), latencia=-1.0, temperatura_atual=80.0, temperatura_alta=80.0), line(at(10), boot_time="1, 2, 4"),
            line(at(20), latencia=nan, temperatura_atual=nan, temperatura_alta=1.0, boot_time=None),
            line(at(9), display=2, latencia=5.0), line(at(12), display=2), line(at(14), display=2), line(at(16), display=2), line(at(19), display=2)]
    found = faults.outage_evidence(telemetry(spark, rows)).orderBy("display_id", "back_at").collect()
    assert [tuple(r)[-4:] for r in found] == [(True, True, True, 0), (None, None, None, 1), (False, False, None, 1), (False, None, None, 1)]
