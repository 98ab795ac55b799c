"""DuckDB statements of the offline-snapshot operators for day 2026-01-10, used to test the Spark plans."""

OFFLINE_CTE = """
reg AS (SELECT DISTINCT fkEmpresa AS company_id, mac_addres AS mac FROM display_registry),
s AS (
  SELECT mac, date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'),
                                            try_strptime(data_hora, '%d-%m-%Y %H:%M'))) AS ts
  FROM telemetry_samples
),
days AS (SELECT DATE '2026-01-09' AS day UNION ALL SELECT DATE '2026-01-10'),
seen AS (SELECT mac, CAST(ts AS DATE) AS day, min(ts) AS first_ts FROM s
         WHERE CAST(ts AS DATE) IN (SELECT day FROM days) GROUP BY ALL),
snaps AS (
  SELECT r.company_id, d.day, r.mac, CAST(d.day AS TIMESTAMP) + to_hours(h.h) AS snapshot,
         (f.first_ts IS NULL OR f.first_ts >= CAST(d.day AS TIMESTAMP) + to_hours(h.h)) AS offline
  FROM reg r CROSS JOIN days d CROSS JOIN range(1, 25) h(h)
  LEFT JOIN seen f ON f.mac = r.mac AND f.day = d.day
),
newly AS (
  SELECT * FROM snaps
  QUALIFY offline AND NOT coalesce(lag(offline) OVER (PARTITION BY company_id, day, mac ORDER BY snapshot), false)
),
present AS (SELECT CAST(ts AS DATE) AS day, count(*) > 0 AS has_samples FROM s
            WHERE CAST(ts AS DATE) IN (SELECT day FROM days) GROUP BY ALL)
"""


def _with(body: str) -> str:
    return "WITH " + OFFLINE_CTE + body


OFFLINE_DISPLAYS_SQL = _with("SELECT company_id, snapshot, mac, offline FROM snaps WHERE day = DATE '2026-01-10'")

NEWLY_OFFLINE_SQL = _with("SELECT company_id, snapshot, mac FROM newly WHERE day = DATE '2026-01-10'")

OFFLINE_DAY_OVER_DAY_SQL = _with(""",
c AS (SELECT company_id, day, snapshot, count(*) FILTER (WHERE offline) AS offline FROM snaps GROUP BY ALL),
y AS (SELECT company_id, offline AS y FROM c WHERE snapshot = TIMESTAMP '2026-01-10 00:00:00'),
p AS (SELECT count(*) > 0 AS has FROM present WHERE day = DATE '2026-01-09')
SELECT c.company_id, c.snapshot, c.offline, CASE WHEN p.has THEN y.y END AS offline_yesterday,
       c.offline - CASE WHEN p.has THEN y.y END AS delta
FROM c LEFT JOIN y USING (company_id) CROSS JOIN p
WHERE c.day = DATE '2026-01-10'
""")

INCIDENTS_DAY_OVER_DAY_SQL = _with(""",
n AS (SELECT company_id, day, count(*) AS n FROM newly GROUP BY ALL),
p AS (SELECT count(*) > 0 AS has FROM present WHERE day = DATE '2026-01-09'),
companies AS (SELECT DISTINCT company_id FROM reg)
SELECT c.company_id,
       coalesce(sum(n.n) FILTER (WHERE n.day = DATE '2026-01-10'), 0) AS incidents_today,
       coalesce(sum(n.n) FILTER (WHERE n.day = DATE '2026-01-09' AND p.has), 0) AS incidents_yesterday,
       coalesce(sum(n.n) FILTER (WHERE n.day = DATE '2026-01-10'), 0)
         - coalesce(sum(n.n) FILTER (WHERE n.day = DATE '2026-01-09' AND p.has), 0) AS difference
FROM companies c LEFT JOIN n USING (company_id) CROSS JOIN p
GROUP BY c.company_id
""")
