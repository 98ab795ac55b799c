"""DuckDB statements of the ticket operators, used to test the Spark plans (now = 2026-01-24 00:00 UTC)."""

TICKETS_CTE = r"""
issues AS (
  SELECT e.fetched_at, unnest(e.issues) AS i FROM ticket_exports e
),
cur AS (
  SELECT i.key AS ticket, arg_max(i.fields, fetched_at) AS f FROM issues GROUP BY i.key
),
tickets AS (
  SELECT ticket,
         CAST(nullif(regexp_extract(f.description, '(?i)zona:\s*([0-9]+)', 1), '') AS HUGEINT)::BIGINT AS zone_id,
         timezone('UTC', try_strptime(f.created, '%Y-%m-%dT%H:%M:%S.%g%z')) AS created,
         timezone('UTC', try_strptime(f.resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z')) AS resolved,
         f.resolutiondate AS resolution_text
  FROM cur
),
rep AS (
  SELECT *, (epoch_us(resolved) - epoch_us(created)) / 60000000.0 AS repair FROM tickets
),
wins AS (SELECT * FROM (VALUES (7), (14), (30)) w(days)),
res AS (
  SELECT w.days, r.* FROM wins w JOIN rep r
    ON r.resolved >= TIMESTAMP '2026-01-24 00:00:00' - to_days(w.days) AND r.resolved <= TIMESTAMP '2026-01-24 00:00:00'
  UNION ALL SELECT 0 AS days, r.* FROM rep r
)
"""


def _with(body: str) -> str:
    return "WITH " + TICKETS_CTE + body


TICKET_INGEST_SQL = _with("SELECT ticket, zone_id, created, resolved FROM tickets")

TICKET_FLOW_SQL = _with("""
SELECT CAST(w.days AS INTEGER) AS days,
       count(*) FILTER (WHERE t.created >= TIMESTAMP '2026-01-24' - to_days(w.days) AND t.created <= TIMESTAMP '2026-01-24') AS opened,
       count(*) FILTER (WHERE t.resolved >= TIMESTAMP '2026-01-24' - to_days(w.days) AND t.resolved <= TIMESTAMP '2026-01-24') AS closed
FROM wins w, tickets t GROUP BY w.days
""")

TICKET_MTTR_SQL = _with(""",
s AS (SELECT days, count(*) AS n, avg(repair) AS m, min(repair) AS lo, max(repair) AS hi
      FROM res WHERE repair IS NOT NULL GROUP BY days),
d AS (SELECT days FROM wins UNION ALL SELECT 0)
SELECT CAST(d.days AS INTEGER) AS days, coalesce(s.n, 0) AS resolved_count,
       coalesce(CASE WHEN d.days = 0 THEN CAST(printf('%.2f', s.m) AS DOUBLE) ELSE round_even(s.m * 10, 0) / 10 END, 0.0) AS mttr_mean,
       coalesce(CASE WHEN d.days = 0 THEN CAST(printf('%.2f', s.lo) AS DOUBLE) ELSE round_even(s.lo * 10, 0) / 10 END, 0.0) AS mttr_min,
       coalesce(CASE WHEN d.days = 0 THEN CAST(printf('%.2f', s.hi) AS DOUBLE) ELSE round_even(s.hi * 10, 0) / 10 END, 0.0) AS mttr_max
FROM d LEFT JOIN s USING (days)
""")

TICKET_SLA_COMPLIANCE_SQL = _with(""",
s AS (SELECT days, count(*) AS n, count(*) FILTER (WHERE repair <= 45) AS ok
      FROM res WHERE repair IS NOT NULL AND days > 0 GROUP BY days)
SELECT CAST(w.days AS INTEGER) AS days, coalesce(CAST(printf('%.1f', s.ok / s.n * 100) AS DOUBLE), 0.0) AS compliance
FROM wins w LEFT JOIN s USING (days)
""")

TICKET_ZONE_RANKING_SQL = _with(""",
z AS (SELECT days, zone_id, round_even(avg(repair) * 10, 0) / 10 AS m
      FROM res WHERE repair IS NOT NULL AND zone_id IS NOT NULL GROUP BY days, zone_id),
b AS (SELECT days, arg_min(zone_id, (m, zone_id)) AS best_zone_id, min(m) AS best_mttr,
             arg_max(zone_id, (m, -zone_id)) AS worst_zone_id, max(m) AS worst_mttr FROM z GROUP BY days),
d AS (SELECT days FROM wins UNION ALL SELECT 0)
SELECT CAST(d.days AS INTEGER) AS days, best_zone_id, best_mttr, worst_zone_id, worst_mttr FROM d LEFT JOIN b USING (days)
""")

TICKET_BACKLOG_SQL = _with("""
SELECT count(*) FILTER (WHERE resolution_text IS NULL OR resolution_text = '') AS open,
       count(*) FILTER (WHERE NOT (resolution_text IS NULL OR resolution_text = '')) AS closed
FROM tickets
""")
