"""The daily load: accounts against SQL, and reruns, absent files and failed days on a few built lines."""

import datetime as dt

import pytest

from fleetscope.operators.ingest_sql import DAILY_LOAD_SQL
from fleetscope.plans import daily_load, queries
from fleetscope.sources.catalog import PROCESS_SAMPLES, TELEMETRY_SAMPLES
from tests.oracle import assert_same
from tests.test_worked_answers import DAY, at, line

NEXT = DAY + dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_accounts_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(queries.daily_load(spark, base), DAILY_LOAD_SQL, base)


def process(day, number):
    """A made-up process line."""
    return dict.fromkeys(PROCESS_SAMPLES.fieldNames()) | dict(
        arquivo=f"raw/processos_AA_{day:%d_%m_%Y}_gw000.csv", linha=number, data_hora=f"{day:%d-%m-%Y} 00:00:00", id_empresa=1, id_display=1,
        mac="M1", ip="10.0.0.1", nome="player", pid=number, memoria=1048576)


def tables(spark, samples, processes):
    return spark.createDataFrame(samples, TELEMETRY_SAMPLES), spark.createDataFrame(processes, PROCESS_SAMPLES)


def accounts(spark, out):
    return {(r.file_day, r.feed): tuple(r)[2:] for r in daily_load.day_accounts(spark, out).collect()}


def test_every_line_is_accounted_for(spark, tmp_path):
    good, no_zone = line(at(1)), line(at(2), zone=None)
    later = DAY + dt.timedelta(days=2)
    samples = [good, good, no_zone, line(at(3), company=None), line(at(4), data_hora="soon"), line(at(5), arquivo="raw/undated.csv"),
               line(at(0, later))]
    daily_load.load_days(*tables(spark, samples, [process(DAY, 2)]), str(tmp_path))
    missing = ("missing", 0, 0, 0, 0, 0)
    assert accounts(spark, str(tmp_path)) == {
        (DAY, "dados"): ("loaded", 1, 5, 4, 2, 2), (DAY, "processos"): ("loaded", 1, 1, 1, 1, 0),
        (NEXT, "dados"): missing, (NEXT, "processos"): missing,
        (later, "dados"): ("loaded", 1, 1, 1, 1, 0), (later, "processos"): missing}
    rejected = spark.read.parquet(f"{tmp_path}/rejected/dados").select("reason").collect()
    assert sorted(r.reason for r in rejected) == ["bad_time", "no_company"]


def test_a_rerun_replaces_its_day_and_a_failed_one_changes_nothing(spark, tmp_path):
    out = str(tmp_path)
    read = lambda: sorted((r.file_day, r.company_id) for r in daily_load.read_loaded(spark, out, "dados").collect())
    first = [line(at(1), company=1), line(at(1), company=2), line(at(1, NEXT), company=1)]
    processes = [process(DAY, 2), process(NEXT, 2)]
    daily_load.load_days(*tables(spark, first, processes), out)
    before = accounts(spark, out)
    daily_load.load_days(*tables(spark, first, processes), out, [DAY])
    assert accounts(spark, out) == before
    assert read() == [(DAY, 1), (DAY, 2), (NEXT, 1)]
    # The day comes again without company 2, whose lines must go.
    daily_load.load_days(*tables(spark, first[:1], processes), out, [DAY])
    assert read() == [(DAY, 1), (NEXT, 1)]
    with pytest.raises(FileNotFoundError, match="processos"):
        daily_load.load_days(*tables(spark, first, processes[1:]), out, [DAY])
    # Two different process lines with one number: the account does not add up, so the load is not listed.
    with pytest.raises(Exception, match="lost or doubled"):
        daily_load.load_days(*tables(spark, first, [*processes, process(DAY, 2) | dict(pid=9)]), out, [DAY])
    assert read() == [(DAY, 1), (NEXT, 1)]
