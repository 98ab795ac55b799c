"""DuckDB statements of the daily zone status, its roll-ups, zone history and the company scores, used
to test the Spark plans (day 2026-01-10, contracts at its noon, tickets at 2026-01-24 00:00 UTC)."""

from fleetscope.operators.gaps_sql import GAP_SAMPLES_CTE
from fleetscope.operators.tickets_sql import TICKETS_CTE

ZONE_DAYS_CTE = GAP_SAMPLES_CTE + """,
zone_days AS (
  SELECT company_id, zone_id, day, count(*) AS displays,
         round_even(sum(CAST(round(availability * 100) AS BIGINT)) / count(*), 0) / 100 AS uptime,
         CAST(sum(alert_episodes) AS BIGINT) AS alerts
  FROM display_span GROUP BY ALL
),
valid AS (
  SELECT fkEmpresa AS company_id, metaDisponibilidade AS target
  FROM service_contracts
  WHERE periodo_inicial <= TIMESTAMP '2026-01-10 12:00:00' AND TIMESTAMP '2026-01-10 12:00:00' <= periodo_final
  QUALIFY row_number() OVER (PARTITION BY fkEmpresa ORDER BY ultima_referencia DESC, metaDisponibilidade DESC) = 1
),
names AS (
  SELECT i.zone_id, coalesce(z.nome, 'Zona ' || CAST(i.zone_id AS VARCHAR)) AS zone_name
  FROM (SELECT id_zona AS zone_id FROM telemetry_samples WHERE id_zona IS NOT NULL
        UNION SELECT idZona FROM zone_catalog) i
  LEFT JOIN zone_catalog z ON z.idZona = i.zone_id
),
status AS (
  SELECT z.company_id, z.zone_id, n.zone_name, z.displays, z.uptime, coalesce(v.target, 95.0) AS target,
         CASE WHEN z.uptime >= coalesce(v.target, 95.0) + 3 THEN 'Estável'
              WHEN z.uptime >= coalesce(v.target, 95.0) THEN 'Em Risco' ELSE 'Crítico' END AS status,
         z.alerts
  FROM zone_days z LEFT JOIN valid v USING (company_id) LEFT JOIN names n USING (zone_id)
  WHERE z.day = DATE '2026-01-10'
)
"""


def _with(body: str) -> str:
    return "WITH " + ZONE_DAYS_CTE + body


ZONE_STATUS_SQL = _with("SELECT company_id, zone_id, zone_name, displays, uptime, target, status, alerts FROM status")

COMPANY_KPIS_SQL = _with("""
SELECT company_id, CAST(sum(displays) AS BIGINT) AS displays, count(*) AS zones,
       count(*) FILTER (WHERE alerts > 0) AS zones_with_alerts,
       round_even(sum(CAST(round(uptime * 100) AS BIGINT)) / count(*), 0) / 100 AS uptime
FROM status GROUP BY company_id
""")

EXTREME_ZONES_SQL = _with("""
SELECT company_id, arg_max(zone_id, (alerts, -zone_id)) AS critical_zone_id,
       arg_min(zone_id, (alerts, zone_id)) AS stable_zone_id
FROM status GROUP BY company_id
""")

DAILY_SNAPSHOT_RETENTION_SQL = "WITH " + GAP_SAMPLES_CTE + """
SELECT company_id, day FROM (SELECT DISTINCT company_id, day FROM samples)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY day DESC) <= 7
"""

ZONE_UPTIME_HISTORY_SQL = _with("""
SELECT company_id, zone_name, day, uptime FROM (
  SELECT z.company_id, n.zone_name, z.day, arg_max(z.uptime, z.zone_id) AS uptime
  FROM zone_days z LEFT JOIN names n USING (zone_id) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY company_id, zone_name ORDER BY day DESC) <= 7
""")

_FACTS = "WITH " + GAP_SAMPLES_CTE + "," + TICKETS_CTE.strip().rstrip(",") + """,
fleet AS (SELECT company_id, count(DISTINCT display_id) AS n FROM samples GROUP BY company_id),
side_totals AS (
  SELECT a.company_id, p.days,
         coalesce(sum(t.downtime) FILTER (WHERE t.side = 'current'), 0) AS down_c,
         coalesce(sum(t.downtime) FILTER (WHERE t.side = 'previous'), 0) AS down_p,
         count(DISTINCT t.display_id) FILTER (WHERE t.side = 'current') AS disp_c,
         count(DISTINCT t.display_id) FILTER (WHERE t.side = 'previous') AS disp_p,
         count(*) FILTER (WHERE t.side = 'current' AND t.is_outage) AS out_c,
         count(*) FILTER (WHERE t.side = 'previous' AND t.is_outage) AS out_p
  FROM anchors a CROSS JOIN periods p LEFT JOIN tagged t ON t.company_id = a.company_id AND t.days = p.days
  GROUP BY a.company_id, p.days
),
mttr AS (
  SELECT w.days,
    coalesce(round_even(avg(r.repair) FILTER (WHERE r.resolved >= TIMESTAMP '2026-01-24' - to_days(w.days)
                                              AND r.resolved <= TIMESTAMP '2026-01-24') * 10, 0) / 10, 0.0) AS m_c,
    coalesce(round_even(avg(r.repair) FILTER (WHERE r.resolved >= TIMESTAMP '2026-01-24' - to_days(2 * w.days)
                                              AND r.resolved <= TIMESTAMP '2026-01-24' - to_days(w.days)) * 10, 0) / 10, 0.0) AS m_p
  FROM wins w, (SELECT * FROM rep WHERE repair IS NOT NULL) r GROUP BY w.days
),
target AS (
  SELECT fkEmpresa AS company_id, metaDisponibilidade AS target FROM service_contracts
  WHERE periodo_inicial <= TIMESTAMP '2026-01-10 12:00:00' AND TIMESTAMP '2026-01-10 12:00:00' <= periodo_final
  QUALIFY row_number() OVER (PARTITION BY fkEmpresa ORDER BY ultima_referencia DESC, metaDisponibilidade DESC) = 1
),
facts AS (
  SELECT s.*, f.n AS fleet, coalesce(m.m_c, 0.0) AS m_c, coalesce(m.m_p, 0.0) AS m_p,
         coalesce(tg.target, 95.0) AS target,
         CASE WHEN disp_c = 0 THEN 100.0
              ELSE CAST(printf('%.2f', greatest(0, (1 - down_c / (disp_c * s.days * 1440)) * 100)) AS DOUBLE) END AS a_c,
         CASE WHEN disp_p = 0 THEN 100.0
              ELSE CAST(printf('%.2f', greatest(0, (1 - down_p / (disp_p * s.days * 1440)) * 100)) AS DOUBLE) END AS a_p,
         down_c / (f.n * s.days * 1440) AS sh_c, down_p / (f.n * s.days * 1440) AS sh_p
  FROM side_totals s JOIN fleet f USING (company_id) LEFT JOIN mttr m USING (days)
  LEFT JOIN target tg USING (company_id)
),
breach AS (
  SELECT *, (1 - target / 100) * fleet * days * 1440 AS budget, down_c / days AS burn FROM facts
),
scored AS (
  SELECT *,
    CASE WHEN burn = 0 THEN NULL WHEN down_c >= budget THEN 0 ELSE CAST(floor((budget - down_c) / burn) AS BIGINT) END AS dtb,
    (CASE WHEN a_c >= 99 THEN 45 WHEN a_c >= 97 THEN 38 WHEN a_c >= 95 THEN 30 WHEN a_c >= 90 THEN 20 ELSE 10 END
     + CASE WHEN sh_c <= 0.01 THEN 25 WHEN sh_c <= 0.03 THEN 18 WHEN sh_c <= 0.05 THEN 10 ELSE 5 END
     + CASE WHEN m_c <= 35 THEN 20 WHEN m_c <= 60 THEN 15 WHEN m_c <= 120 THEN 8 ELSE 3 END
     + CASE WHEN out_c = 0 THEN 10 WHEN out_c <= 2 THEN 7 WHEN out_c <= 5 THEN 4 ELSE 1 END) AS hs_c,
    (CASE WHEN a_p >= 99 THEN 45 WHEN a_p >= 97 THEN 38 WHEN a_p >= 95 THEN 30 WHEN a_p >= 90 THEN 20 ELSE 10 END
     + CASE WHEN sh_p <= 0.01 THEN 25 WHEN sh_p <= 0.03 THEN 18 WHEN sh_p <= 0.05 THEN 10 ELSE 5 END
     + CASE WHEN m_p <= 35 THEN 20 WHEN m_p <= 60 THEN 15 WHEN m_p <= 120 THEN 8 ELSE 3 END
     + CASE WHEN out_p = 0 THEN 10 WHEN out_p <= 2 THEN 7 WHEN out_p <= 5 THEN 4 ELSE 1 END) AS hs_p,
    (CASE WHEN a_c < a_p THEN 35 ELSE 0 END + CASE WHEN down_c > down_p THEN 25 ELSE 0 END
     + CASE WHEN m_c > m_p THEN 20 ELSE 0 END + CASE WHEN out_c >= 5 THEN 20 ELSE 0 END) AS risk
  FROM breach
)
"""

HEALTH_SCORE_SQL = _FACTS + """
SELECT company_id, CAST(days AS INTEGER) AS days, CAST(hs_c AS INTEGER) AS score,
       CASE WHEN hs_c >= 85 THEN 'saudável' WHEN hs_c >= 70 THEN 'degradada' WHEN hs_c >= 50 THEN 'crítica'
            ELSE 'colapso' END AS status,
       CAST(hs_p AS INTEGER) AS score_previous, CAST(hs_c - hs_p AS INTEGER) AS change
FROM scored
"""

SLA_BREACH_FORECAST_SQL = _FACTS + """
SELECT company_id, CAST(days AS INTEGER) AS days, dtb AS days_to_breach,
       CAST(printf('%.2f', a_c - target) AS DOUBLE) AS margin
FROM scored
"""

OPERATIONAL_RISK_SQL = _FACTS + """
SELECT company_id, CAST(days AS INTEGER) AS days, CAST(risk AS INTEGER) AS score,
       CASE WHEN dtb <= 3 THEN 'alto'
            WHEN risk >= 70 THEN 'alto'
            WHEN risk >= 40 THEN 'médio'
            WHEN dtb <= 7 THEN 'médio'
            ELSE 'baixo' END AS level
FROM scored
"""
