"""Small fleets with answers worked out by hand."""

import datetime as dt

import pytest

from fleetscope.operators import dimensions, offline, periods, scoring, tickets, zones
from fleetscope.plans import reports
from fleetscope.sources.catalog import (
    DISPLAY_REGISTRY, PROCESS_SAMPLES, SERVICE_CONTRACTS, TELEMETRY_SAMPLES, TICKET_EXPORTS, ZONE_CATALOG,
)
from fleetscope.sources.raw_csv import read_raw_csv

DAY = dt.date(2026, 1, 10)


def line(at, display=1, zone=1, company=1, n=[1], **values):
    """A made-up telemetry line; every call gets the next line number."""
    n[0] += 1
    row = dict.fromkeys(TELEMETRY_SAMPLES.fieldNames())
    return row | dict(arquivo=f"raw/dados_AA_{at:%d_%m_%Y}_gw000.csv", linha=n[0], data_hora=f"{at:%d-%m-%Y %H:%M:%S}", id_empresa=company,
                      id_display=display, id_zona=zone, mac=f"M{display}", ip="10.0.0.1", boot_time="1, 2, 3") | values


def at(minute, day=DAY):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute)


class Fleet:
    """The tables a report reads, from a few rows."""

    def __init__(self, spark, lines, contracts=(), zone_names=(), registry=()):
        self.spark = spark
        self.telemetry_samples = spark.createDataFrame(list(lines), TELEMETRY_SAMPLES)
        self.process_samples = spark.createDataFrame([], PROCESS_SAMPLES)
        self.service_contracts = spark.createDataFrame(list(contracts), SERVICE_CONTRACTS)
        self.zone_catalog = spark.createDataFrame(list(zone_names), ZONE_CATALOG)
        self.display_registry = spark.createDataFrame(list(registry), DISPLAY_REGISTRY)
        self.ticket_exports = spark.createDataFrame([], TICKET_EXPORTS)


@pytest.fixture(scope="module")
def two_weeks(spark):
    """Zone 1 loses 9 minutes now and 19 minutes eight days ago; zone 2 loses none."""
    before = DAY - dt.timedelta(days=8)
    return Fleet(spark, [line(at(0, before)), line(at(20, before)), line(at(21, before)), line(at(600)), line(at(610)),
                         line(at(600), display=2, zone=2), line(at(601), display=2, zone=2)])


def test_zone_periods(two_weeks):
    rows = {(r.zone_id, r.days): r for r in zones.zone_period_metrics(two_weeks.telemetry_samples).collect()}
    # The silence between the days, 8 days less 11 hours and 21 minutes, ends now as well.
    silent = 8 * 1440 + 600 - 21 - 1
    week = rows[1, 7]
    assert (week.downtime, week.downtime_previous, week.outages, week.displays, week.displays_with_outage) == (silent + 9, 19, 2, 1, 1)
    assert (rows[1, 14].downtime, rows[1, 14].downtime_previous) == (silent + 28, 0)
    assert (rows[2, 7].downtime, rows[2, 7].availability, rows[2, 7].trend) == (0, 100.0, "estável")


def test_uptime_and_fortnights(two_weeks):
    tel = two_weeks.telemetry_samples
    week = {r.days: r for r in periods.uptime_rows(tel).collect()}[7]
    assert (week.rows, week.downtime) == (4, 8 * 1440 + 578 + 9)
    rows = {r.zone_id: r for r in zones.zone_fortnight_comparison(tel).collect()}
    assert (rows[1].capacity, rows[1].outages, rows[1].recurrence, rows[2].down) == (20160, 3, "Sim", 0)
    share = {r.zone_id: (r.reporting, r.share) for r in zones.zone_fleet_share(tel).collect()}
    assert share == {1: (1, 50.0), 2: (1, 50.0)}


def test_contract_choice(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    fleet = Fleet(spark, [line(at(0)), line(at(0), company=2)],
                  [(1, 99.0, 30, day(1), day(31), day(2)), (1, 98.0, 20, day(1), day(31), day(3)), (2, 97.0, 10, day(1), day(5), day(1))])
    got = {r.company_id: (r.target, r.sla_minutes, r.has_contract) for r in dimensions.active_contract(fleet.service_contracts, fleet.telemetry_samples, day(10)).collect()}
    assert got == {1: (98.0, 20, True), 2: (95.0, None, False)}


def test_breach_forecast(spark):
    facts = spark.createDataFrame([(1, 7, 90.0, 1, 700, 93.06), (2, 7, 90.0, 1, 2000, 80.0), (3, 7, 90.0, 1, 0, 100.0)],
                                  "company_id long, days int, target double, fleet_displays long, downtime long, availability double")
    got = {r.company_id: (r.days_to_breach, r.margin) for r in scoring.sla_breach_forecast(facts).collect()}
    assert got == {1: (3, 3.06), 2: (0, -10.0), 3: (None, 10.0)}  # 1008 minutes may be lost, 100 a day are


def test_offline_snapshots(spark):
    registry = [(1, "M1", 1), (2, "M2", 1)]
    fleet = Fleet(spark, [line(at(30)), line(at(90), display=2)], registry=registry)
    count = {r.snapshot.hour or 24: r.offline for r in offline.offline_day_over_day(fleet.telemetry_samples, fleet.display_registry, DAY).collect()}
    assert (count[1], count[2]) == (1, 0)


def test_windows_without_tickets(spark):
    when = lambda d: dt.datetime(2026, 1, d)
    one = spark.createDataFrame([(1, when(1), when(1) + dt.timedelta(minutes=30))], "zone_id long, created timestamp, resolved timestamp")
    got = {r.days: r.compliance for r in tickets.ticket_sla_compliance(one, when(20)).collect()}
    assert got == {7: 0.0, 14: 0.0, 30: 100.0}
    assert {r.compliance for r in tickets.ticket_sla_compliance(one.where("zone_id = 9"), when(20)).collect()} == {0.0}


def test_operations_report_uses_each_contract_and_needs_no_ticket(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    fleet = Fleet(spark, [line(at(0)), line(at(1)), line(at(0), company=2, display=2)], [(1, 99.0, 30, day(1), day(31), day(2))])
    got = {r.company_id: r.document.resumo_chamados_30_dias for r in reports.report_operations(fleet, day(11), day(11)).collect()}
    assert {k: (v.sla_min, v.percentual_dentro_sla) for k, v in got.items()} == {1: (30.0, 0.0), 2: (45.0, 0.0)}


def test_zone_report_of_one_day(spark):
    """Two zones share a name, and samples of later days are there already."""
    days = [DAY + dt.timedelta(days=k) for k in range(-9, 3)]
    fleet = Fleet(spark, [line(at(m, d), display=z, zone=z) for d in days for z in (1, 2) for m in (0, 1)], zone_names=[(1, "Hall"), (2, "Hall")])
    (row,) = reports.report_zones(fleet, DAY).collect()
    kept = [f"{DAY - dt.timedelta(days=k):%d-%m-%Y}" for k in range(6, -1, -1)]
    assert sorted(row.document.dias) == kept and sorted(row.document.historico7dias["Hall"]) == kept
    assert row.document.dias["10-01-2026"].historico24h == {"Hall": {"00h": 100.0}}
    # What was built on the day is what a later run builds.
    fleet.telemetry_samples = fleet.telemetry_samples.where("substr(data_hora, 1, 2) <= '10'")
    assert reports.report_zones(fleet, DAY).collect() == [row]


def test_network_report_after_silent_days(spark):
    first = DAY - dt.timedelta(days=4)
    level = lambda mb: {"download": mb * 2**20, "upload": 0, "dropin": mb, "errin": 0, "latencia": 1.0, "mtu": 1500}
    fleet = Fleet(spark, [line(at(0, first), **level(100)), line(at(0), **level(345600)), line(at(5000, first), display=2, **level(1))])
    full = {(r.display_id, r.day): r.document for r in reports.report_network(fleet).collect()}
    (one,) = reports.report_network(fleet, DAY).collect()
    assert one.document == full[1, DAY]
    assert (one.document.kpis.download_mbs, one.document.kpis.pacotes_descartados) == (1.0, 345500)


def test_hardware_report_keeps_lines_within_a_minute(spark):
    lines = [line(at(0) + dt.timedelta(seconds=12 * k), cpu_percentual=float(k)) for k in range(10)]
    (row,) = reports.report_hardware(Fleet(spark, [*lines, lines[3]])).collect()
    assert [h.cpu_porcentagem for h in row.document.historico_dados] == [float(k) for k in range(10)]
    assert row.document.dashboard.cards.cpu.percentual == 9.0


def test_last_incident_snapshot_has_its_own_date(spark):
    rows = reports.report_incidents(Fleet(spark, [line(at(30))], registry=[(1, "M1", 1)]), DAY).collect()
    assert max((r.document.Data, r.document.Hora) for r in rows) == (dt.date(2026, 1, 11), "00:00")


def test_missing_raw_files_are_an_error(spark, tmp_path):
    (tmp_path / "dados_AA_10_01_2026_gw001.csv").write_text("data_hora,id_display\n10-01-2026 00:00:00,1\n")
    assert read_raw_csv(spark, str(tmp_path), "dados", DAY).count() == 1
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, str(tmp_path), "dados", DAY + dt.timedelta(days=1))
