"""Histories that daily jobs keep, against plain Python over the same made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetscope.operators import dimensions
from fleetscope.operators.gaps import gap_samples
from fleetscope.operators.periods import availability_daily, daily_totals
from fleetscope.plans import incident_runs, revisions, ticket_log
from fleetscope.sources.catalog import SERVICE_CONTRACTS, TELEMETRY_SAMPLES

DAY = dt.date(2026, 1, 1)


def moment(minute):
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(minutes=minute)


def lines(minutes, late=()):
    """A telemetry line per (minute, display, zone); those in ``late`` land in the next day's file."""
    out = []
    for n, (minute, display, zone) in enumerate(minutes):
        at = moment(minute)
        landed = at + dt.timedelta(days=n in late)
        row = dict.fromkeys(TELEMETRY_SAMPLES.fieldNames()) | dict(
            arquivo=f"raw/dados_AA_{landed:%d_%m_%Y}_gw000.csv", linha=n, data_hora=f"{at:%d-%m-%Y %H:%M:%S}", id_empresa=1 + display // 3,
            id_display=display, id_zona=zone, mac=f"M{display}", ip="10.0.0.1")
        out += [row] * (1 + (n % 50 == 0))  # some lines were uploaded twice
    return out


def four_days():
    draw = random.Random(1)
    minutes = [(m, d, d % 2) for d in range(4) for m in range(0, 4 * 1440, 7) if draw.random() < 0.3 and (d, m // 1440) != (2, 1)]
    minutes += [(m + 1, d, z) for m, d, z in minutes[::5]] + [(3000, 0, 1), (1439, 1, 1), (1440, 1, 1)]
    return lines(minutes, late={i for i in range(len(minutes)) if draw.random() < 0.05})


def test_hour_summaries_give_the_gaps_of_all_samples(spark, sf_dir):
    tel = spark.read.schema(TELEMETRY_SAMPLES).parquet(f"{sf_dir}/telemetry_samples.parquet")
    halves = [revisions.hour_summaries(tel.where(F.col("linha") % 2 == k)) for k in (0, 1)]
    columns = ["company_id", "day", "samples", "downtime", "outages", "displays"]
    got = revisions.company_days(revisions.joined(halves[0].unionByName(halves[1]))).select(columns)
    want = daily_totals(tel).withColumnRenamed("rows", "samples").select(columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_each_run_publishes_what_its_files_change(spark, tmp_path):
    tel, store = spark.createDataFrame(four_days(), TELEMETRY_SAMPLES).cache(), str(tmp_path / "store")
    runs = [DAY + dt.timedelta(days=i) for i in range(5)]
    expected, latest = [], {}
    for run in runs:
        known = tel.where(F.to_date(F.regexp_extract("arquivo", r"_(\d\d_\d\d_\d{4})_", 1), "dd_MM_yyyy") <= F.lit(run))
        samples = {(r.company_id, r.day): r["count"] for r in gap_samples(known).groupBy("company_id", "day").count().collect()}
        for r in availability_daily(known).collect():
            key, now = (r.company_id, r.day), (samples[r.company_id, r.day], r.downtime, r.displays)
            revision, before = latest.get(key, (0, None))
            if now != before:
                latest[key] = (revision + 1, now)
                expected.append((*key, run, revision + 1, *now, r.availability, now[1] - before[1] if before else None))
        for _ in range(1 + (run == runs[1])):  # one run is repeated
            revisions.publish(tel, store, run)
    got = sorted(map(tuple, revisions.read_revisions(spark, store).collect()))
    assert got == sorted(expected) and any(r[3] > 1 for r in got)


def test_incident_runs_in_any_order_leave_one_history(spark, tmp_path):
    draw = random.Random(2)
    rows = [(draw.randrange(3 * 1440), d, 1) for d in range(5) for _ in range(4)]
    registry = [(1, "M0", 1), (2, "M1", 1), (3, "M2", 2), (4, "M3", 2), (5, "M3", 1), (6, "silent", 2), (7, "M1", 1)]
    runs = sorted(moment(m) + dt.timedelta(seconds=s) for m, s in ((30, 5), (700, 0), (1400, 1), (1440 + 500, 2), (1440 + 500, 3), (4000, 0), (2 * 1440, 0)))
    macs = {c: {m for _, m, x in registry if x == c} for c in (1, 2)}
    off = {(c, r): {m for m in macs[c] if not any(f"M{d}" == m and moment(t).date() == r.date() and moment(t) < r for t, d, _ in rows)} for c in macs for r in runs}
    expected = []
    for c in macs:
        new = {r: len(off[c, r] - (off[c, runs[i - 1]] if i and runs[i - 1].date() == r.date() else set())) for i, r in enumerate(runs)}
        for r in runs:
            yesterday = [x for x in runs if x.date() == r.date() - dt.timedelta(days=1)]
            before = len(off[c, yesterday[-1]]) if yesterday else None
            today, then = sum(new[x] for x in runs if x.date() == r.date() and x <= r), sum(new[x] for x in yesterday)
            n = len(off[c, r])
            expected.append((c, r, len(macs[c]), n, new[r], before, None if before is None else n - before, today, then, today - then))
    tel = spark.createDataFrame(lines(rows), TELEMETRY_SAMPLES)
    reg = spark.createDataFrame(registry, "idDisplay long, mac_addres string, fkEmpresa long")
    for k, order in enumerate(([runs], [runs[4:], runs[:2], runs[1:5]])):
        for part in order:
            incident_runs.record(tel, reg, part, str(tmp_path / str(k)))
        assert sorted(map(tuple, incident_runs.run_history(spark, str(tmp_path / str(k))).collect())) == sorted(expected)


def test_contract_timeline_at_every_instant(spark):
    draw = random.Random(3)
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = [(draw.randrange(4), draw.choice([95.0, 99.0]), draw.choice([30, 60]), day(a := draw.randrange(20)), day(a + draw.randrange(-1, 9)), day(draw.randrange(3))) for _ in range(40)]
    rows += [(9, 99.0, 30, day(0), day(0), day(0)), (9, 99.0, 30, day(0) + dt.timedelta(microseconds=1), day(5), day(1)), (8, 99.0, 30, day(5), day(4), day(0))]
    got = dimensions.contract_timeline(spark.createDataFrame(rows, SERVICE_CONTRACTS)).collect()
    step = dt.timedelta(microseconds=1)
    for company in {r[0] for r in rows}:
        spans = sorted((r.valid_from, r.valid_to, r.target, r.sla_minutes) for r in got if r.company_id == company)
        assert all(b[0] > a[1] and (b[0] > a[1] + step or a[2:] != b[2:]) for a, b in zip(spans, spans[1:]))
        for at in {x + d for r in rows for x in r[3:5] for d in (-step, dt.timedelta(0), step)}:
            valid = [(r[5], r[1], -r[2]) for r in rows if r[0] == company and r[3] <= at <= r[4]]
            want = [(max(valid)[1], -max(valid)[2])] if valid else []
            assert [s[2:] for s in spans if s[0] <= at <= s[1]] == want


def test_ticket_periods_do_not_depend_on_the_order_of_searches(spark, tmp_path):
    draw = random.Random(4)
    found = [(i, moment(60 * draw.randrange(0, 24 * 9)), f"FLD-{draw.randrange(12)}", draw.choice("ab"), draw.choice(["High", None]), draw.choice([None, "", "2026-01-02", "2026-01-02"])) for i in range(150)]
    found += found[:5] + [(900, moment(1440), "FLD-99", "a", None, None), (901, moment(2880), "FLD-99", "b", None, "x")]
    history = []
    for key in {r[2] for r in found}:
        states, last = {}, None
        for r in sorted(r for r in found if r[2] == key):
            states[r[1]] = r[3:]
        own = []
        for at in sorted(states):
            if states[at] != last:
                closed = bool(states[at][2])
                own.append([key, at, None, *states[at][:2], closed, bool(own and own[-1][5] and not closed)])
                last = states[at]
        for a, b in zip(own, own[1:]):
            a[2] = b[1]
        history += map(tuple, own)
    frame = spark.createDataFrame(found, ticket_log.FOUND)
    for k, parts in enumerate((1, 3)):
        store = str(tmp_path / str(k))
        for p in range(parts):
            ticket_log.add_search(frame.where(F.col("change_id") % parts == p), store)
        assert set(map(tuple, ticket_log.read_history(spark, store).collect())) == set(history)
    days = [DAY + dt.timedelta(days=i) for i in range(11)]
    expected = []
    for d in days:
        end = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)
        state = [h[5] for h in history if h[1] < end and (h[2] is None or h[2] >= end)]
        first = {h[0]: min(x[1] for x in history if x[0] == h[0]) for h in history}
        was = lambda h: next((x[5] for x in history if x[0] == h[0] and x[2] == h[1]), None)
        today = [h for h in history if h[1].date() == d]
        expected.append((d, state.count(False), state.count(True), sum(first[h[0]] == h[1] for h in today), sum(h[5] and was(h) is False for h in today), sum(h[6] for h in today)))
    got = ticket_log.backlog_daily(ticket_log.read_history(spark, store), days[0], days[-1])
    assert sorted(map(tuple, got.collect())) == expected
