"""Results do not depend on how the work is split, and plans stay inside the JVM."""

import inspect

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import gaps, network
from fleetscope.plans import queries
from fleetscope.sources.catalog import Tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("bucket_seconds", [60, 600, 86400, 10 ** 9])
def test_gaps_do_not_depend_on_bucket_width(spark, data_root, bucket_seconds):
    tel = Tables(spark, f"{data_root}/odd").telemetry_samples
    cols = ["arquivo", "linha", "prev_ts", "gap_minutes", "downtime", "day_gap", "cpu_start", "latency_start"]
    base = _rows(gaps.gap_samples(tel, alerts=True), cols)
    assert _rows(gaps.gap_samples(tel, alerts=True, bucket_seconds=bucket_seconds), cols) == base


def test_gaps_do_not_depend_on_row_order_or_partitions(spark, data_root):
    tel = Tables(spark, f"{data_root}/odd").telemetry_samples
    shuffled = tel.orderBy(F.rand(7)).repartition(13)
    cols = ["arquivo", "linha", "gap_minutes", "downtime"]
    assert _rows(gaps.downtime_gaps(shuffled), cols) == _rows(gaps.downtime_gaps(tel), cols)


def test_network_series_do_not_depend_on_partitions(spark, data_root):
    tel = Tables(spark, f"{data_root}/odd").telemetry_samples
    cols = ["display_id", "ts", "rebooted", "download_rate", "dropin_delta"]
    assert (_rows(network.network_samples(tel.repartition(11)), cols)
            == _rows(network.network_samples(tel.coalesce(1)), cols))


def test_adding_a_company_leaves_others_unchanged(spark, data_root):
    tel = Tables(spark, f"{data_root}/odd").telemetry_samples
    extra = tel.where(F.col("id_empresa") == 1).withColumn("id_empresa", F.lit(999)).withColumn(
        "arquivo", F.concat(F.col("arquivo"), F.lit("x")))
    from fleetscope.operators.periods import availability_calendar
    cols = ["company_id", "days", "downtime", "displays", "availability"]
    before = _rows(availability_calendar(tel), cols)
    after = [r for r in _rows(availability_calendar(tel.unionByName(extra)), cols) if r[0] != 999]
    assert after == before


BATCH_QUERIES = [n for n, f in inspect.getmembers(queries, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == queries.__name__]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_have_no_python_udfs_or_single_partition_windows(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
            assert "SinglePartition" not in below, (name, line)
