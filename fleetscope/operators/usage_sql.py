"""DuckDB statements of the traffic, disk and program operators, used to test the Spark plans."""

_MINUTE = ("date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'), "
           "try_strptime(data_hora, '%d-%m-%Y %H:%M')))")

# For every boot and date: the greatest counters up to that date and before it, each looked up on its own.
DATA_VOLUME_DAILY_SQL = f"""
WITH lines AS (
  SELECT id_display AS display_id, CAST({_MINUTE} AS DATE) AS day, boot_time, upload, download
  FROM telemetry_samples WHERE {_MINUTE} IS NOT NULL
),
seen AS (SELECT DISTINCT display_id, day, boot_time FROM lines),
boots AS (
  SELECT s.display_id, s.day, s.boot_time,
         max(l.upload) - coalesce(max(l.upload) FILTER (WHERE l.day < s.day), 0) AS sent,
         max(l.download) - coalesce(max(l.download) FILTER (WHERE l.day < s.day), 0) AS received
  FROM seen s LEFT JOIN lines l ON l.display_id = s.display_id AND l.boot_time = s.boot_time AND l.day <= s.day
  GROUP BY ALL
)
SELECT display_id, day, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS received_bytes
FROM boots GROUP BY display_id, day
"""

DISK_FULL_FORECAST_SQL = f"""
WITH days AS (
  SELECT id_display AS display_id, CAST({_MINUTE} AS DATE) AS day, max(disco_usado) AS used, max(total_disco) AS total
  FROM telemetry_samples WHERE {_MINUTE} IS NOT NULL GROUP BY ALL HAVING max(disco_usado) IS NOT NULL
),
known AS (
  SELECT display_id, count(*) AS dates, arg_max(used, day) AS used_bytes, arg_max_null(total, day) AS total_bytes,
         CASE WHEN count(*) > 1 THEN regr_slope(used, date_diff('day', DATE '2025-01-01', day)) END AS growth
  FROM days GROUP BY display_id
)
SELECT *, CASE WHEN used_bytes >= total_bytes THEN 0.0 WHEN growth >= 1 THEN (total_bytes - used_bytes) / growth END AS days_left
FROM known
"""

PROCESS_FOOTPRINT_DAILY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT arquivo, linha, id_empresa AS company_id, {_MINUTE} AS ts, id_display AS display_id, nome AS program, memoria,
         CASE WHEN CAST(uso_cpu AS VARCHAR) = 'nan' THEN NULL ELSE uso_cpu END AS cpu
  FROM process_samples WHERE id_empresa IS NOT NULL AND {_MINUTE} IS NOT NULL
),
snapshots AS (
  SELECT company_id, program, display_id, ts, sum(memoria) AS memory FROM lines GROUP BY ALL
),
readings AS (
  SELECT company_id, CAST(ts AS DATE) AS day, program, avg(cpu) AS cpu_mean FROM lines GROUP BY ALL
)
SELECT s.company_id, CAST(s.ts AS DATE) AS day, s.program, count(DISTINCT s.display_id) AS displays, count(*) AS snapshots,
       avg(s.memory) / 1048576 AS memory_mean_mb, max(s.memory) / 1048576 AS memory_peak_mb, any_value(r.cpu_mean) AS cpu_mean
FROM snapshots s JOIN readings r ON r.company_id = s.company_id AND r.day = CAST(s.ts AS DATE) AND r.program IS NOT DISTINCT FROM s.program
GROUP BY ALL
"""
