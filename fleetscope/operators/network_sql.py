"""DuckDB statements of the network operators over the landed tables, used to test the Spark plans."""

NETWORK_CTE = """
lines AS (
  SELECT DISTINCT arquivo, linha, id_display AS display_id,
         date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'),
                                       try_strptime(data_hora, '%d-%m-%Y %H:%M'))) AS ts,
         boot_time, download, upload, dropin, errin, latencia, mtu,
         conn_established, conn_listen, conn_time_wait, conn_close_wait, conn_syn_sent
  FROM telemetry_samples
),
net AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY display_id, ts ORDER BY arquivo, linha) AS rn
    FROM lines WHERE ts IS NOT NULL) WHERE rn = 1
),
keyed AS (
  SELECT *, CASE WHEN boot_time IS NULL THEN NULL
                 ELSE array_to_string(string_split(boot_time, ',')[1:2], ',') END AS boot_key
  FROM net
),
seq AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(boot_key) OVER w AS prev_boot_key,
         lag(dropin) OVER w AS prev_dropin, lag(errin) OVER w AS prev_errin
  FROM keyed WINDOW w AS (PARTITION BY display_id ORDER BY ts)
),
flags AS (
  SELECT *, (prev_ts IS NULL OR boot_key IS DISTINCT FROM prev_boot_key) AS rebooted,
         round_even(download / 1048576 * 100, 0) / 100 AS download_mb,
         round_even(upload / 1048576 * 100, 0) / 100 AS upload_mb,
         epoch(ts) - epoch(prev_ts) AS secs
  FROM seq
),
rates AS (
  SELECT *,
    CASE WHEN rebooted THEN 0.0 WHEN download_mb / secs IS NULL THEN NULL
         ELSE round_even(greatest(0, download_mb / secs) * 10000, 0) / 10000 END AS download_rate,
    CASE WHEN rebooted THEN 0.0 WHEN upload_mb / secs IS NULL THEN NULL
         ELSE round_even(greatest(0, upload_mb / secs) * 10000, 0) / 10000 END AS upload_rate,
    CAST(CASE WHEN rebooted THEN 0 WHEN dropin - prev_dropin IS NULL THEN NULL
              ELSE greatest(0, dropin - prev_dropin) END AS BIGINT) AS dropin_delta,
    CAST(CASE WHEN rebooted THEN 0 WHEN errin - prev_errin IS NULL THEN NULL
              ELSE greatest(0, errin - prev_errin) END AS BIGINT) AS errin_delta
  FROM flags
),
valid_rates AS (SELECT * FROM rates WHERE download_rate IS NOT NULL AND upload_rate IS NOT NULL)
"""


def _with(body: str) -> str:
    return "WITH " + NETWORK_CTE + body


def _rpy(expr: str, digits: int) -> str:
    return f"CAST(printf('%.{digits}f', {expr}) AS DOUBLE)"


REBOOT_FLAGS_SQL = _with("SELECT display_id, ts, boot_key, rebooted FROM rates")

NETWORK_RATES_SQL = _with("SELECT display_id, ts, download_rate, upload_rate FROM valid_rates")

COUNTER_DELTAS_SQL = _with("SELECT display_id, ts, dropin_delta, errin_delta FROM rates")

SAMPLE_COVERAGE_SQL = _with(f""",
d AS (SELECT display_id, CAST(ts AS DATE) AS day, count(*) AS minutes FROM valid_rates GROUP BY ALL),
c AS (SELECT *, least({_rpy("minutes / 1440 * 100", 1)}, 100.0) AS coverage FROM d)
SELECT display_id, day, minutes, coverage,
       CASE WHEN coverage >= 99 THEN 'Excelente' WHEN coverage >= 95 THEN 'Normal'
            WHEN coverage >= 90 THEN 'Degradado' ELSE 'Crítico' END AS status
FROM c
""")

HOURLY_STABILITY_SQL = _with(f"""
SELECT display_id, date_trunc('hour', ts) AS hour,
       {_rpy("least(count(*) / 60 * 100, 100)", 1)} AS stability,
       {_rpy("avg(CASE WHEN CAST(latencia AS VARCHAR) = 'nan' THEN NULL ELSE latencia END)", 1)} AS latency_avg,
       CAST(coalesce(sum(dropin_delta), 0) AS BIGINT) AS dropped_packets
FROM rates GROUP BY ALL
""")

TRAILING_HOUR_SERIES_SQL = _with(f""",
last_minute AS (SELECT display_id, max(ts) AS last_ts FROM rates GROUP BY display_id)
SELECT r.display_id, r.ts, strftime(r.ts, '%H:%M:%S') AS label, {_rpy("r.latencia", 1)} AS latency_ms
FROM rates r JOIN last_minute l USING (display_id)
WHERE r.ts >= l.last_ts - INTERVAL 60 MINUTE
""")

NETWORK_DIAGNOSTICS_SQL = _with("""
SELECT display_id, ts,
       CASE WHEN mtu = 65536 THEN 'loopback' WHEN mtu = 9000 THEN 'jumbo frame' ELSE 'padrão' END AS interface,
       download > 0 AS has_download, latencia < 100 AS latency_ok, mtu = 1500 AS mtu_standard,
       conn_established, conn_listen, conn_time_wait, conn_close_wait, conn_syn_sent, dropin_delta, errin_delta
FROM rates QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY ts DESC) = 1
""")

LATEST_SAMPLE_SQL = """
WITH lines AS (
  SELECT DISTINCT arquivo, linha, id_display AS display_id,
         date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'),
                                       try_strptime(data_hora, '%d-%m-%Y %H:%M'))) AS ts,
         cpu_percentual AS cpu_pct, ram_percentual AS ram_pct, disco_percentual AS disk_pct,
         latencia AS latency_ms, temperatura_atual AS temp
  FROM telemetry_samples
)
SELECT display_id, ts, arquivo, linha, cpu_pct, ram_pct, disk_pct, latency_ms, temp
FROM lines WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY ts DESC, arquivo DESC, linha DESC) = 1
"""

_SPEED = """CASE WHEN {r} * 1048576 >= 1073741824 THEN printf('%.2f', {r} * 1048576 / 1073741824) || ' GB/s'
     WHEN {r} * 1048576 >= 1048576 THEN printf('%.2f', {r} * 1048576 / 1048576) || ' MB/s'
     WHEN {r} * 1048576 >= 1024 THEN printf('%.1f', {r} * 1048576 / 1024) || ' KB/s'
     ELSE printf('%.0f', {r} * 1048576) || ' B/s' END"""

NETWORK_KPIS_SQL = _with(f"""
SELECT display_id, ts, download_rate, upload_rate, {_SPEED.format(r="download_rate")} AS download_text,
       {_SPEED.format(r="upload_rate")} AS upload_text, latencia AS latency_ms
FROM valid_rates QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY ts DESC) = 1
""")

DISPLAY_REBOOTS_DAILY_SQL = _with("""
SELECT display_id, CAST(ts AS DATE) AS day, count(*) AS samples,
       count(*) FILTER (WHERE rebooted AND prev_ts IS NOT NULL) AS reboots
FROM rates GROUP BY ALL
""")
