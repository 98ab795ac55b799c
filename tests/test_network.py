import pytest

from fleetscope.operators import network, network_sql
from fleetscope.plans import queries
from fleetscope.sources.catalog import TELEMETRY_SAMPLES
from tests.oracle import assert_same
from tests.test_worked_answers import at, line

CASES = [
    ("reboot_flags", network_sql.REBOOT_FLAGS_SQL),
    ("network_rates", network_sql.NETWORK_RATES_SQL),
    ("counter_deltas", network_sql.COUNTER_DELTAS_SQL),
    ("sample_coverage", network_sql.SAMPLE_COVERAGE_SQL),
    ("hourly_stability", network_sql.HOURLY_STABILITY_SQL),
    ("trailing_hour_series", network_sql.TRAILING_HOUR_SERIES_SQL),
    ("network_diagnostics", network_sql.NETWORK_DIAGNOSTICS_SQL),
    ("latest_sample", network_sql.LATEST_SAMPLE_SQL),
    ("network_kpis", network_sql.NETWORK_KPIS_SQL),
    ("display_reboots_daily", network_sql.DISPLAY_REBOOTS_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)


def test_speed_text(spark):
    from pyspark.sql import functions as F
    from fleetscope.functions.labels import speed_text
    rates = [1023 / 2**20, 1024 / 2**20, 1.0, 1024.0]
    df = spark.createDataFrame([(r,) for r in rates], "r double")
    got = [r[0] for r in df.select(speed_text(F.col("r"))).collect()]
    assert got == ["1023 B/s", "1.0 KB/s", "1.00 MB/s", "1.00 GB/s"]


def test_rates_of_rising_counters_start_again_at_boot(spark):
    mib = 1024 ** 2
    rows = [line(at(0), download=60 * mib, upload=0), line(at(1), download=180 * mib, upload=6 * mib),
            line(at(3), download=180 * mib, upload=18 * mib), line(at(4), download=9 * mib, upload=mib, boot_time="1, 2, 4"),
            line(at(5), download=69 * mib, upload=mib, boot_time="1, 2, 4")]
    found = network.network_rates(spark.createDataFrame(rows, TELEMETRY_SAMPLES), cumulative=True).orderBy("ts").collect()
    assert [(r.download_rate, r.upload_rate) for r in found] == [(0, 0), (2.0, 0.1), (0, 0.1), (0, 0), (1.0, 0)]
