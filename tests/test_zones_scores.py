import pytest

from fleetscope.operators import zones_sql
from fleetscope.plans import queries
from tests.oracle import assert_same

CASES = [
    ("zone_status", zones_sql.ZONE_STATUS_SQL),
    ("company_kpis", zones_sql.COMPANY_KPIS_SQL),
    ("extreme_zones", zones_sql.EXTREME_ZONES_SQL),
    ("daily_snapshot_retention", zones_sql.DAILY_SNAPSHOT_RETENTION_SQL),
    ("zone_uptime_history", zones_sql.ZONE_UPTIME_HISTORY_SQL),
    ("health_score", zones_sql.HEALTH_SCORE_SQL),
    ("sla_breach_forecast", zones_sql.SLA_BREACH_FORECAST_SQL),
    ("operational_risk", zones_sql.OPERATIONAL_RISK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)


DAY_CASES = CASES[:3]


@pytest.mark.parametrize("name,sql", DAY_CASES, ids=[c[0] for c in DAY_CASES])
def test_day_queries_on_a_day_with_samples(spark, data_root, name, sql):
    base = f"{data_root}/sf0.1"
    df = getattr(queries, name)(spark, base)
    assert df.count() > 0
    assert_same(df, sql, base)
