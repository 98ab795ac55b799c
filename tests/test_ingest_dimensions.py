import pytest

from fleetscope.operators import ingest_sql
from fleetscope.plans import queries
from tests.oracle import assert_same

CASES = [
    ("normalize_telemetry_daily", ingest_sql.NORMALIZE_TELEMETRY_DAILY_SQL),
    ("normalize_processes_daily", ingest_sql.NORMALIZE_PROCESSES_DAILY_SQL),
    ("quarantine_bad_samples", ingest_sql.QUARANTINE_BAD_SAMPLES_SQL),
    ("minute_bucket", ingest_sql.MINUTE_BUCKET_SQL),
    ("dedupe_samples", ingest_sql.DEDUPE_SAMPLES_SQL),
    ("late_sample_audit", ingest_sql.LATE_SAMPLE_AUDIT_SQL),
    ("top_processes", ingest_sql.TOP_PROCESSES_SQL),
    ("telemetry_process_join", ingest_sql.TELEMETRY_PROCESS_JOIN_SQL),
    ("report_top_processes", ingest_sql.REPORT_TOP_PROCESSES_SQL),
    ("resolve_display_owner", ingest_sql.RESOLVE_DISPLAY_OWNER_SQL),
    ("active_contract", ingest_sql.ACTIVE_CONTRACT_SQL),
    ("contract_terms", ingest_sql.CONTRACT_TERMS_SQL),
    ("zone_names", ingest_sql.ZONE_NAMES_SQL),
    ("registry_reconciliation", ingest_sql.REGISTRY_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)
