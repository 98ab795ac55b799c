"""DuckDB statements of the gap, period, span, alert and zone operators over the landed tables, used to
test the Spark plans.  Each constant is one query over views named like the tables."""

# Distinct readable lines with all ids set; each sample's previous sample in its series and date;
# gap, downtime and outage; alert flags (NaN as null, tested as text because DuckDB folds isnan from
# Parquet statistics that leave NaN out) and the first sample of each run per date.
GAP_SAMPLES_CTE = """
lines AS (
  SELECT DISTINCT arquivo, linha, id_empresa AS company_id, id_zona AS zone_id, id_display AS display_id,
         date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'),
                                       try_strptime(data_hora, '%d-%m-%Y %H:%M'))) AS ts,
         cpu_percentual, ram_percentual, disco_percentual, latencia
  FROM telemetry_samples
),
series AS (
  SELECT * FROM lines
  WHERE ts IS NOT NULL AND company_id IS NOT NULL AND zone_id IS NOT NULL AND display_id IS NOT NULL
),
gaps AS (
  SELECT *, CAST(ts AS DATE) AS day,
         lag(ts) OVER (PARTITION BY company_id, zone_id, display_id ORDER BY ts, arquivo, linha) AS prev_ts,
         lag(ts) OVER (PARTITION BY company_id, zone_id, display_id, CAST(ts AS DATE)
                       ORDER BY ts, arquivo, linha) AS prev_day_ts,
         coalesce(CASE WHEN CAST(cpu_percentual AS VARCHAR) = 'nan' THEN NULL ELSE cpu_percentual END > 49, false) AS cpu_over,
         coalesce(CASE WHEN CAST(ram_percentual AS VARCHAR) = 'nan' THEN NULL ELSE ram_percentual END > 59, false) AS ram_over,
         coalesce(CASE WHEN CAST(disco_percentual AS VARCHAR) = 'nan' THEN NULL ELSE disco_percentual END > 59, false) AS disk_over,
         coalesce(CASE WHEN CAST(latencia AS VARCHAR) = 'nan' THEN NULL ELSE latencia END > 20, false) AS latency_over
  FROM series
),
samples AS (
  SELECT *, CAST(date_diff('minute', prev_ts, ts) AS BIGINT) AS gap_minutes,
         CAST(CASE WHEN date_diff('minute', prev_ts, ts) > 2 THEN date_diff('minute', prev_ts, ts) - 1 ELSE 0 END
              AS BIGINT) AS downtime,
         date_diff('minute', prev_ts, ts) > 2 AS is_outage,
         CAST(date_diff('minute', prev_day_ts, ts) AS BIGINT) AS day_gap,
         cpu_over AND NOT coalesce(lag(cpu_over) OVER w, false) AS cpu_start,
         ram_over AND NOT coalesce(lag(ram_over) OVER w, false) AS ram_start,
         disk_over AND NOT coalesce(lag(disk_over) OVER w, false) AS disk_start,
         latency_over AND NOT coalesce(lag(latency_over) OVER w, false) AS latency_start
  FROM gaps
  WINDOW w AS (PARTITION BY company_id, zone_id, display_id, day ORDER BY ts, arquivo, linha)
),
anchors AS (SELECT company_id, max(ts) AS anchor FROM samples GROUP BY company_id),
periods AS (SELECT * FROM (VALUES (7), (14), (30)) p(days)),
tagged AS (
  SELECT s.*, p.days,
         CASE WHEN s.ts >= a.anchor - to_days(p.days) THEN 'current'
              WHEN s.ts >= a.anchor - to_days(2 * p.days) THEN 'previous' END AS side
  FROM samples s JOIN anchors a USING (company_id), periods p
  WHERE s.ts >= a.anchor - to_days(2 * p.days)
),
period_totals AS (
  SELECT a.company_id, p.days,
         coalesce(sum(t.downtime) FILTER (WHERE t.side = 'current'), 0) AS downtime,
         coalesce(sum(t.downtime) FILTER (WHERE t.side = 'previous'), 0) AS downtime_previous,
         count(t.ts) FILTER (WHERE t.side = 'current') AS n_rows,
         count(DISTINCT t.display_id) FILTER (WHERE t.side = 'current') AS displays
  FROM anchors a CROSS JOIN periods p
  LEFT JOIN tagged t ON t.company_id = a.company_id AND t.days = p.days
  GROUP BY a.company_id, p.days
),
display_days AS (
  SELECT company_id, zone_id, display_id, day, count(*) AS n_samples, sum(downtime) AS downtime,
         count(*) FILTER (WHERE is_outage) AS outages,
         date_diff('minute', min(ts), max(ts)) AS span,
         coalesce(sum(day_gap - 1.5) FILTER (WHERE day_gap > 1.5), 0) AS off_minutes,
         count(*) FILTER (WHERE cpu_start) + count(*) FILTER (WHERE ram_start)
           + count(*) FILTER (WHERE disk_start) + count(*) FILTER (WHERE latency_start) AS alert_episodes
  FROM samples GROUP BY ALL
),
display_span AS (
  SELECT *, CASE WHEN n_samples < 2 OR span = 0 THEN 100.0
                 ELSE round_even(least((span - off_minutes) / span * 100, 100) * 100, 0) / 100 END AS availability
  FROM display_days
)
"""


def _with(body: str) -> str:
    return "WITH " + GAP_SAMPLES_CTE + body


def _rpy(expr: str, digits: int = 2) -> str:
    return f"CAST(printf('%.{digits}f', {expr}) AS DOUBLE)"


DOWNTIME_GAPS_SQL = _with("""
SELECT arquivo, linha, company_id, zone_id, display_id, ts, gap_minutes, downtime FROM samples
""")

OUTAGE_EPISODES_SQL = _with("""
SELECT arquivo, linha, company_id, zone_id, display_id, prev_ts AS last_seen, ts AS back_at, downtime
FROM samples WHERE downtime > 0
""")

PERIOD_SPLIT_SQL = _with("""
SELECT arquivo, linha, CAST(days AS INTEGER) AS days, company_id, display_id, ts, downtime, side FROM tagged
""")

AVAILABILITY_CALENDAR_SQL = _with(f"""
SELECT company_id, CAST(days AS INTEGER) AS days, CAST(downtime AS BIGINT) AS downtime, displays,
       coalesce({_rpy("greatest(0, (1 - downtime / (displays * days * 1440)) * 100)")}, 100.0) AS availability
FROM period_totals
""")

UPTIME_ROWS_SQL = _with("""
SELECT company_id, CAST(days AS INTEGER) AS days, n_rows AS "rows", CAST(downtime AS BIGINT) AS downtime,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE round_even((n_rows - downtime) / n_rows * 100 * 100, 0) / 100 END AS uptime
FROM period_totals
""")

DOWNTIME_PERIOD_COMPARISON_SQL = _with("""
SELECT company_id, CAST(days AS INTEGER) AS days, CAST(downtime AS BIGINT) AS "current",
       CAST(downtime_previous AS BIGINT) AS previous, CAST(downtime - downtime_previous AS BIGINT) AS difference,
       CAST(greatest(0, 2 * downtime - downtime_previous) AS BIGINT) AS projection
FROM period_totals
""")

_DAILY = """
daily AS (
  SELECT company_id, day, count(*) AS n_rows, sum(downtime) AS downtime, count(DISTINCT display_id) AS displays
  FROM samples GROUP BY company_id, day
)
"""

AVAILABILITY_DAILY_SQL = _with("," + _DAILY + f"""
SELECT company_id, day, CAST(downtime AS BIGINT) AS downtime, displays,
       {_rpy("greatest(0, (1 - downtime / (displays * 1440)) * 100)")} AS availability
FROM daily
""")

UPTIME_ROWS_DAILY_SQL = _with("," + _DAILY + """
SELECT company_id, day, n_rows AS "rows", CAST(downtime AS BIGINT) AS downtime,
       round_even((n_rows - downtime) / n_rows * 100 * 100, 0) / 100 AS uptime
FROM daily
""")

AVAILABILITY_SPAN_SQL = _with("""
SELECT company_id, zone_id, display_id, day, availability FROM display_span
""")

_HOURLY = """
hourly AS (
  SELECT company_id, zone_id, display_id, day, strftime(ts, '%H') || 'h' AS hour, count(*) AS n,
         date_diff('minute', min(ts), max(ts)) AS span,
         coalesce(sum(day_gap - 1.5) FILTER (WHERE day_gap > 1.5), 0) AS off_minutes
  FROM samples GROUP BY ALL
),
hourly_display AS (
  SELECT h.company_id, h.zone_id, h.display_id, h.day, h.hour,
         CASE WHEN h.n < 2 OR h.span = 0 THEN 100.0
              ELSE round_even(least((h.span - h.off_minutes) / h.span * 100, 100) * 100, 0) / 100 END AS availability
  FROM hourly h JOIN display_days d USING (company_id, zone_id, display_id, day)
  WHERE d.n_samples >= 2
)
"""

AVAILABILITY_HOURLY_DISPLAY_SQL = _with("," + _HOURLY + """
SELECT company_id, zone_id, display_id, day, hour, availability FROM hourly_display
""")

AVAILABILITY_HOURLY_ZONE_SQL = _with("," + _HOURLY + """
SELECT company_id, zone_id, day, hour,
       round_even(sum(CAST(round(availability * 100) AS BIGINT)) / count(*), 0) / 100 AS availability
FROM hourly_display GROUP BY ALL
""")

_ZONE_EPISODES = """
zone_episodes AS (
  SELECT company_id, zone_id, day,
         count(*) FILTER (WHERE cpu_start) AS cpu, count(*) FILTER (WHERE ram_start) AS ram,
         count(*) FILTER (WHERE disk_start) AS disk, count(*) FILTER (WHERE latency_start) AS latency
  FROM samples GROUP BY ALL
)
"""

ALERT_EPISODES_SQL = _with("," + _ZONE_EPISODES + """
SELECT company_id, zone_id, day, metric, CAST(episodes AS BIGINT) AS episodes FROM (
  SELECT company_id, zone_id, day, 'cpu' AS metric, cpu AS episodes FROM zone_episodes
  UNION ALL SELECT company_id, zone_id, day, 'ram', ram FROM zone_episodes
  UNION ALL SELECT company_id, zone_id, day, 'disk', disk FROM zone_episodes
  UNION ALL SELECT company_id, zone_id, day, 'latency', latency FROM zone_episodes
  UNION ALL SELECT company_id, zone_id, day, 'total', cpu + ram + disk + latency FROM zone_episodes)
""")

DISPLAY_DAILY_HEALTH_SQL = _with("""
SELECT company_id, zone_id, display_id, day, n_samples AS samples, CAST(downtime AS BIGINT) AS downtime,
       outages, availability, alert_episodes
FROM display_span
""")

ZONE_RECURRENCES_SQL = _with("""
SELECT company_id, zone_id, count(*) AS outages,
       CASE WHEN count(*) >= 5 THEN 'alto' WHEN count(*) >= 3 THEN 'médio' ELSE 'baixo' END AS risk
FROM samples JOIN anchors USING (company_id)
WHERE is_outage AND ts >= anchor - INTERVAL 7 DAY
GROUP BY company_id, zone_id
""")

ZONE_OUTAGE_TREND_SQL = _with("""
SELECT company_id, zone_id, day, count(*) AS outages FROM samples WHERE is_outage GROUP BY ALL
""")

ZONE_PERIOD_METRICS_SQL = _with(f""",
z AS (
  SELECT company_id, zone_id, days,
         CAST(coalesce(sum(downtime) FILTER (WHERE side = 'current'), 0) AS BIGINT) AS downtime,
         CAST(coalesce(sum(downtime) FILTER (WHERE side = 'previous'), 0) AS BIGINT) AS downtime_previous,
         count(DISTINCT display_id) FILTER (WHERE side = 'current') AS displays,
         count(DISTINCT display_id) FILTER (WHERE side = 'current' AND is_outage) AS displays_with_outage,
         count(*) FILTER (WHERE side = 'current' AND is_outage) AS outages
  FROM tagged GROUP BY ALL
  HAVING count(*) FILTER (WHERE side = 'current') > 0
),
a AS (
  SELECT *, {_rpy("greatest(0, (1 - downtime / (displays * days * 1440)) * 100)")} AS availability,
         {_rpy("greatest(0, (1 - downtime_previous / (displays * days * 1440)) * 100)")} AS availability_previous
  FROM z
)
SELECT company_id, zone_id, CAST(days AS INTEGER) AS days, downtime, downtime_previous, displays,
       displays_with_outage, outages, availability, availability_previous,
       {_rpy("availability - availability_previous")} AS delta,
       CASE WHEN {_rpy("availability - availability_previous")} > 0 THEN 'melhora'
            WHEN {_rpy("availability - availability_previous")} < 0 THEN 'piora' ELSE 'estável' END AS trend
FROM a
""")

_FORTNIGHT = f""",
fz AS (
  SELECT company_id, zone_id, count(DISTINCT display_id) * 20160 AS capacity,
         CAST(coalesce(sum(downtime) FILTER (WHERE ts >= anchor - INTERVAL 14 DAY), 0) AS BIGINT) AS down,
         CAST(coalesce(sum(downtime) FILTER (WHERE ts >= anchor - INTERVAL 28 DAY
                                           AND ts < anchor - INTERVAL 14 DAY), 0) AS BIGINT) AS down_previous,
         count(*) FILTER (WHERE ts >= anchor - INTERVAL 14 DAY AND is_outage) AS outages
  FROM samples JOIN anchors USING (company_id) GROUP BY company_id, zone_id
),
fa AS (
  SELECT *, {_rpy("greatest(0, 100 - down / capacity * 100)")} AS availability,
         {_rpy("greatest(0, 100 - down_previous / capacity * 100)")} AS availability_previous
  FROM fz
),
fd AS (SELECT *, {_rpy("availability - availability_previous")} AS delta FROM fa)
"""

ZONE_FORTNIGHT_COMPARISON_SQL = _with(_FORTNIGHT + f"""
SELECT company_id, zone_id, CAST(capacity AS BIGINT) AS capacity, down, down_previous,
       down - down_previous AS down_difference, availability, availability_previous, delta,
       CAST({_rpy("delta * 100", 0)} AS BIGINT) AS points,
       CASE WHEN delta > 0 THEN 'melhora' WHEN delta < 0 THEN 'piora' ELSE 'estavel' END AS trend,
       outages, CASE WHEN outages > 1 THEN 'Sim' ELSE 'Não' END AS recurrence
FROM fd
""")

ZONE_FORTNIGHT_FORECAST_SQL = _with(_FORTNIGHT + f"""
SELECT company_id, zone_id, {_rpy("least(100, greatest(0, availability + delta))")} AS forecast_availability,
       CAST(floor((1 - {_rpy("least(100, greatest(0, availability + delta))")} / 100) * capacity) AS BIGINT)
         AS forecast_downtime
FROM fd
""")

ZONE_FLEET_SHARE_SQL = _with(f""",
fleet AS (SELECT company_id, count(DISTINCT display_id) AS n FROM samples GROUP BY company_id)
SELECT s.company_id, s.zone_id, CAST(sum(s.downtime) AS BIGINT) AS downtime,
       count(DISTINCT s.display_id) AS reporting,
       {_rpy("count(DISTINCT s.display_id) / any_value(f.n) * 100")} AS share
FROM samples s JOIN anchors a USING (company_id) JOIN fleet f USING (company_id)
WHERE s.ts >= a.anchor - INTERVAL 7 DAY
GROUP BY s.company_id, s.zone_id
""")

TREND_PROJECTION_SQL = _with(""",
daily AS (
  SELECT company_id, day, count(*) AS outages,
         row_number() OVER (PARTITION BY company_id ORDER BY day DESC) AS r
  FROM samples WHERE is_outage GROUP BY company_id, day
),
ab AS (
  SELECT company_id, max(outages) FILTER (WHERE r = 1) AS a, max(outages) FILTER (WHERE r = 2) AS b
  FROM daily GROUP BY company_id HAVING count(*) >= 2
)
SELECT company_id, CAST(step AS INTEGER) AS step, CAST(greatest(0, a + step * (a - b)) AS BIGINT) AS value
FROM ab, range(1, 5) t(step)
""")
