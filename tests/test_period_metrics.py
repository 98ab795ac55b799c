import pytest

from fleetscope.operators import gaps_sql
from fleetscope.plans import queries
from tests.oracle import assert_same

CASES = [
    ("period_split", gaps_sql.PERIOD_SPLIT_SQL),
    ("availability_calendar", gaps_sql.AVAILABILITY_CALENDAR_SQL),
    ("uptime_rows", gaps_sql.UPTIME_ROWS_SQL),
    ("downtime_period_comparison", gaps_sql.DOWNTIME_PERIOD_COMPARISON_SQL),
    ("availability_daily", gaps_sql.AVAILABILITY_DAILY_SQL),
    ("uptime_rows_daily", gaps_sql.UPTIME_ROWS_DAILY_SQL),
    ("availability_span", gaps_sql.AVAILABILITY_SPAN_SQL),
    ("availability_hourly_display", gaps_sql.AVAILABILITY_HOURLY_DISPLAY_SQL),
    ("availability_hourly_zone", gaps_sql.AVAILABILITY_HOURLY_ZONE_SQL),
    ("alert_episodes", gaps_sql.ALERT_EPISODES_SQL),
    ("display_daily_health", gaps_sql.DISPLAY_DAILY_HEALTH_SQL),
    ("zone_recurrences", gaps_sql.ZONE_RECURRENCES_SQL),
    ("zone_outage_trend", gaps_sql.ZONE_OUTAGE_TREND_SQL),
    ("zone_period_metrics", gaps_sql.ZONE_PERIOD_METRICS_SQL),
    ("zone_fortnight_comparison", gaps_sql.ZONE_FORTNIGHT_COMPARISON_SQL),
    ("zone_fortnight_forecast", gaps_sql.ZONE_FORTNIGHT_FORECAST_SQL),
    ("zone_fleet_share", gaps_sql.ZONE_FLEET_SHARE_SQL),
    ("trend_projection", gaps_sql.TREND_PROJECTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)
