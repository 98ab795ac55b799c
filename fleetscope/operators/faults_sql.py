"""DuckDB statements of the blackout, outage-ticket and contract-statement operators, used to test the Spark plans."""

from fleetscope.operators.gaps_sql import GAP_SAMPLES_CTE
from fleetscope.operators.tickets_sql import TICKETS_CTE

# Every silent minute of every display, one row each.
ZONE_BLACKOUTS_SQL = "WITH " + GAP_SAMPLES_CTE + """,
silent AS (
  SELECT company_id, zone_id, display_id, unnest(generate_series(prev_ts + INTERVAL 1 MINUTE, ts - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute
  FROM samples WHERE is_outage
),
dark AS (
  SELECT company_id, zone_id, minute, count(DISTINCT display_id) AS n,
         minute - to_minutes(row_number() OVER (PARTITION BY company_id, zone_id ORDER BY minute)) AS run
  FROM silent GROUP BY company_id, zone_id, minute HAVING count(DISTINCT display_id) >= 2
)
SELECT d.company_id, d.zone_id, min(d.minute) AS started_at, count(DISTINCT d.minute) AS minutes,
       count(DISTINCT s.display_id) AS displays, max(d.n) AS displays_at_once
FROM dark d JOIN silent s USING (company_id, zone_id, minute)
GROUP BY d.company_id, d.zone_id, d.run
"""

# Sao Paulo has kept three hours behind UTC since 2019.
OUTAGE_TICKETS_SQL = "WITH " + GAP_SAMPLES_CTE + "," + TICKETS_CTE + """,
outages AS (
  SELECT arquivo, linha, company_id, zone_id, display_id, prev_ts AS last_seen, ts AS back_at,
         prev_ts + INTERVAL 3 HOURS AS since, ts + INTERVAL 3 HOURS AS until
  FROM samples WHERE is_outage
)
SELECT o.arquivo, o.linha, o.company_id, o.zone_id, o.display_id, o.last_seen, o.back_at,
       count(t.ticket) FILTER (WHERE t.created >= o.since) AS raised,
       count(t.ticket) FILTER (WHERE t.resolved IS NULL OR t.resolved >= o.since) AS open,
       first(t.ticket ORDER BY t.created, t.ticket) FILTER (WHERE t.created >= o.since) AS first_ticket
FROM outages o LEFT JOIN tickets t ON t.zone_id = o.zone_id AND t.created <= o.until
GROUP BY ALL
"""

MONTHLY_CONTRACT_STATEMENT_SQL = "WITH " + GAP_SAMPLES_CTE + """,
months AS (
  SELECT company_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT display_id) AS displays, sum(downtime) AS downtime
  FROM samples GROUP BY ALL
),
dates AS (
  SELECT company_id, month, displays, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) + INTERVAL 12 HOURS AS noon FROM months
),
targets AS (
  SELECT d.company_id, d.month, d.displays,
         coalesce((SELECT c.metaDisponibilidade FROM service_contracts c
                   WHERE c.fkEmpresa = d.company_id AND c.periodo_inicial <= d.noon AND d.noon <= c.periodo_final
                   ORDER BY c.ultima_referencia DESC, c.metaDisponibilidade DESC LIMIT 1), 95.0) AS target
  FROM dates d
),
allowances AS (
  SELECT company_id, month, count(*) * any_value(displays) * 1440 AS possible, sum((1 - target / 100) * displays * 1440) AS allowed
  FROM targets GROUP BY ALL
)
SELECT company_id, month, displays, CAST(downtime AS BIGINT) AS downtime, CAST(possible AS BIGINT) AS possible, allowed,
       greatest(0, (1 - downtime / possible) * 100) AS availability, downtime > allowed AS breached
FROM months JOIN allowances USING (company_id, month)
"""

SHARED_FAULT_PAIRS_SQL = "WITH " + GAP_SAMPLES_CTE + """,
silent AS (
  SELECT DISTINCT company_id, display_id, unnest(generate_series(prev_ts + INTERVAL 1 MINUTE, ts - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute
  FROM samples WHERE is_outage
),
totals AS (SELECT company_id, display_id, count(*) AS n FROM silent GROUP BY ALL),
both_silent AS (
  SELECT company_id, a.display_id AS display_a, b.display_id AS display_b, minute,
         minute - INTERVAL 1 MINUTE IS DISTINCT FROM lag(minute) OVER (PARTITION BY company_id, a.display_id, b.display_id ORDER BY minute) AS begins
  FROM silent a JOIN silent b USING (company_id, minute) WHERE a.display_id < b.display_id
),
pairs AS (
  SELECT company_id, display_a, display_b, count(*) AS minutes_both, count(*) FILTER (WHERE begins) AS occasions FROM both_silent GROUP BY ALL
)
SELECT p.company_id, display_a, display_b, minutes_both, a.n + b.n - minutes_both AS minutes_either,
       minutes_both / (a.n + b.n - minutes_both) AS overlap, occasions
FROM pairs p JOIN totals a ON a.company_id = p.company_id AND a.display_id = display_a
             JOIN totals b ON b.company_id = p.company_id AND b.display_id = display_b
"""

OUTAGE_EVIDENCE_SQL = "WITH " + GAP_SAMPLES_CTE + """,
readings AS (
  SELECT DISTINCT arquivo, linha, boot_time, CASE WHEN CAST(latencia AS VARCHAR) != 'nan' THEN latencia END AS latency,
         CASE WHEN CAST(temperatura_atual AS VARCHAR) != 'nan' THEN temperatura_atual END AS heat,
         CASE WHEN CAST(temperatura_alta AS VARCHAR) != 'nan' THEN temperatura_alta END AS heat_limit
  FROM telemetry_samples
),
signs AS (
  SELECT s.*, r.boot_time != lag(r.boot_time) OVER w AS rebooted, lag(r.latency) OVER w = -1 AS packet_lost,
         lag(r.heat) OVER w >= lag(r.heat_limit) OVER w AS overheated
  FROM samples s JOIN readings r USING (arquivo, linha)
  WINDOW w AS (PARTITION BY company_id, zone_id, display_id ORDER BY ts, arquivo, linha)
),
outages AS (SELECT * FROM signs WHERE is_outage)
SELECT o.arquivo, o.linha, o.company_id, o.zone_id, o.display_id, o.prev_ts AS last_seen, o.ts AS back_at,
       o.rebooted, o.packet_lost, o.overheated, count(DISTINCT n.display_id) AS silent_neighbours
FROM outages o LEFT JOIN outages n ON n.company_id = o.company_id AND n.zone_id = o.zone_id AND n.display_id != o.display_id
  AND greatest(n.prev_ts, o.prev_ts) + INTERVAL 1 MINUTE < least(n.ts, o.ts)
GROUP BY ALL
"""
