"""DuckDB statements of the ingest, process and dimension operators, used to test the Spark plans."""

_TS = ("date_trunc('minute', coalesce(try_strptime(data_hora, '%d-%m-%Y %H:%M:%S'), "
       "try_strptime(data_hora, '%d-%m-%Y %H:%M')))")


def _rnp(expr: str) -> str:
    return f"round_even({expr} * 100, 0) / 100"


NORMALIZE_TELEMETRY_DAILY_SQL = f"""
SELECT arquivo, linha, {_TS} AS ts, id_empresa AS company_id, id_display AS display_id, id_zona AS zone_id,
       {_rnp("total_disco / 1073741824")} AS disk_total_gb, {_rnp("disco_usado / 1073741824")} AS disk_used_gb,
       {_rnp("disco_livre / 1073741824")} AS disk_free_gb, disco_percentual AS disk_pct,
       processador_nome AS cpu_name, nucleos_fiscos AS cores_physical, nucleos_totais AS cores_total,
       {_rnp("frequencia_max / 1000")} AS freq_max_ghz, {_rnp("frequencia_atual / 1000")} AS freq_ghz,
       cpu_percentual AS cpu_pct, {_rnp("ram_total / 1073741824")} AS ram_total_gb,
       {_rnp("ram_disponivel / 1073741824")} AS ram_free_gb, ram_percentual AS ram_pct,
       {_rnp("upload / 1048576")} AS upload_mb, {_rnp("download / 1048576")} AS download_mb,
       errin, dropin, mtu, latencia AS latency_ms, conn_established, conn_listen, conn_time_wait,
       conn_close_wait, conn_syn_sent, mac, ip, boot_time, temperatura_atual AS temp,
       temperatura_alta AS temp_high, temperatura_critica AS temp_critical
FROM (SELECT DISTINCT * FROM telemetry_samples)
WHERE id_empresa IS NOT NULL AND {_TS} IS NOT NULL
"""

NORMALIZE_PROCESSES_DAILY_SQL = f"""
SELECT arquivo, linha, {_TS} AS ts, id_empresa AS company_id, id_display AS display_id, id_zona AS zone_id,
       pid, usuario AS user_name, nome AS process_name, {_rnp("memoria / 1048576")} AS memory_mb,
       uso_cpu AS cpu_pct, mac, ip
FROM process_samples
WHERE id_empresa IS NOT NULL AND {_TS} IS NOT NULL
"""

QUARANTINE_BAD_SAMPLES_SQL = f"""
SELECT arquivo, linha, reason FROM (
  SELECT DISTINCT arquivo, linha,
         CASE WHEN {_TS} IS NULL THEN 'bad_time' WHEN id_empresa IS NULL THEN 'no_company'
              WHEN id_zona IS NULL THEN 'no_zone' END AS reason
  FROM telemetry_samples)
WHERE reason IS NOT NULL
"""

MINUTE_BUCKET_SQL = f"""
SELECT DISTINCT 'dados' AS feed, arquivo, linha, {_TS} AS ts FROM telemetry_samples
UNION ALL
SELECT DISTINCT 'processos' AS feed, arquivo, linha, {_TS} AS ts FROM process_samples
"""

DEDUPE_SAMPLES_SQL = f"""
SELECT display_id, ts, arquivo, linha FROM (
  SELECT id_display AS display_id, {_TS} AS ts, arquivo, linha FROM telemetry_samples)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY display_id, ts ORDER BY arquivo, linha) = 1
"""

LATE_SAMPLE_AUDIT_SQL = f"""
WITH per_line AS (
  SELECT arquivo, linha, count(*) AS copies, any_value({_TS}) AS ts,
         CAST(strptime(regexp_extract(arquivo, '_(\\d{{2}}_\\d{{2}}_\\d{{4}})_', 1), '%d_%m_%Y') AS DATE) AS file_day
  FROM telemetry_samples GROUP BY arquivo, linha
)
SELECT file_day, count(*) AS lines, CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE ts IS NULL) AS unreadable,
       count(*) FILTER (WHERE CAST(ts AS DATE) < file_day) AS late
FROM per_line GROUP BY file_day
"""

TOP_PROCESSES_SQL = f"""
SELECT mac, ip, ts, CAST(rank AS INTEGER) AS rank, pid, process_name, memory_mb FROM (
  SELECT mac, ip, {_TS} AS ts, pid, nome AS process_name, {_rnp("memoria / 1048576")} AS memory_mb,
         row_number() OVER (PARTITION BY mac, ip, {_TS} ORDER BY memoria DESC, pid, arquivo, linha) AS rank
  FROM process_samples WHERE {_TS} IS NOT NULL)
WHERE rank <= 5
"""

TELEMETRY_PROCESS_JOIN_SQL = f"""
WITH t AS (SELECT DISTINCT arquivo, linha, mac, ip, {_TS} AS ts FROM telemetry_samples),
p AS (SELECT arquivo, linha, mac, ip, {_TS} AS ts FROM process_samples)
SELECT t.arquivo AS t_arquivo, t.linha AS t_linha, p.arquivo AS p_arquivo, p.linha AS p_linha, t.mac, t.ip, t.ts
FROM t JOIN p ON t.mac = p.mac AND t.ip = p.ip AND t.ts = p.ts
"""

REPORT_TOP_PROCESSES_SQL = f"""
WITH t AS (
  SELECT mac, ip, {_TS} AS ts, cpu_percentual, ram_percentual, disco_percentual, ram_total, ram_disponivel
  FROM telemetry_samples WHERE {_TS} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mac, ip, {_TS} ORDER BY arquivo, linha) = 1
),
p AS (
  SELECT * FROM (
    SELECT mac, ip, {_TS} AS ts, pid, nome, memoria, uso_cpu,
           row_number() OVER (PARTITION BY mac, ip, {_TS} ORDER BY memoria DESC, pid, arquivo, linha) AS rank
    FROM process_samples WHERE {_TS} IS NOT NULL)
  WHERE rank <= 5
),
o AS (SELECT mac_addres AS mac, min(idDisplay) AS display_id, arg_min(fkEmpresa, idDisplay) AS company_id
      FROM display_registry GROUP BY mac_addres)
SELECT o.company_id, o.display_id, p.ts, CAST(p.rank AS INTEGER) AS rank, p.pid, p.nome AS process_name,
       {_rnp("p.memoria / 1048576")} AS memory_mb, p.uso_cpu AS process_cpu_pct,
       t.cpu_percentual AS cpu_pct, t.ram_percentual AS ram_pct, t.disco_percentual AS disk_pct,
       {_rnp("(t.ram_total - t.ram_disponivel) / 1073741824")} AS ram_used_gb
FROM p JOIN t USING (mac, ip, ts) JOIN o USING (mac)
"""

RESOLVE_DISPLAY_OWNER_SQL = """
WITH o AS (SELECT mac_addres AS mac, min(idDisplay) AS display_id, arg_min(fkEmpresa, idDisplay) AS company_id
           FROM display_registry GROUP BY mac_addres)
SELECT DISTINCT t.arquivo, t.linha, t.mac, o.display_id, o.company_id
FROM telemetry_samples t JOIN o ON t.mac = o.mac
"""

_COMPANIES = """
companies AS (
  SELECT id_empresa AS company_id FROM telemetry_samples WHERE id_empresa IS NOT NULL
  UNION SELECT fkEmpresa FROM service_contracts
)
"""

ACTIVE_CONTRACT_SQL = "WITH " + _COMPANIES + """,
valid AS (
  SELECT fkEmpresa AS company_id, metaDisponibilidade AS target, sla AS sla_minutes
  FROM service_contracts
  WHERE periodo_inicial <= TIMESTAMP '2026-01-10 12:00:00' AND TIMESTAMP '2026-01-10 12:00:00' <= periodo_final
  QUALIFY row_number() OVER (PARTITION BY fkEmpresa ORDER BY ultima_referencia DESC, metaDisponibilidade DESC) = 1
)
SELECT c.company_id, coalesce(v.target, 95.0) AS target, CAST(v.sla_minutes AS INTEGER) AS sla_minutes,
       v.company_id IS NOT NULL AS has_contract
FROM companies c LEFT JOIN valid v USING (company_id)
"""

CONTRACT_TERMS_SQL = "WITH " + _COMPANIES + """,
one AS (
  SELECT fkEmpresa AS company_id, metaDisponibilidade AS target, sla AS sla_minutes
  FROM service_contracts
  QUALIFY row_number() OVER (PARTITION BY fkEmpresa
                             ORDER BY ultima_referencia DESC, metaDisponibilidade DESC, sla DESC) = 1
)
SELECT c.company_id, coalesce(o.target, 95.0) AS target, CAST(coalesce(o.sla_minutes, 45) AS INTEGER) AS sla_minutes
FROM companies c LEFT JOIN one o USING (company_id)
"""

ZONE_NAMES_SQL = """
WITH ids AS (SELECT id_zona AS zone_id FROM telemetry_samples WHERE id_zona IS NOT NULL
             UNION SELECT idZona FROM zone_catalog)
SELECT i.zone_id, coalesce(z.nome, 'Zona ' || CAST(i.zone_id AS VARCHAR)) AS zone_name
FROM ids i LEFT JOIN zone_catalog z ON z.idZona = i.zone_id
"""

REGISTRY_RECONCILIATION_SQL = """
WITH rep AS (SELECT DISTINCT mac FROM telemetry_samples),
reg AS (SELECT mac_addres AS mac, count(*) AS registrations, count(DISTINCT idDisplay) AS ids
        FROM display_registry GROUP BY mac_addres)
SELECT mac, 'unregistered' AS problem, CAST(0 AS BIGINT) AS registrations FROM rep WHERE mac NOT IN (SELECT mac FROM reg)
UNION ALL
SELECT mac, 'silent', registrations FROM reg WHERE mac NOT IN (SELECT mac FROM rep WHERE mac IS NOT NULL)
UNION ALL
SELECT mac, 'duplicate', registrations FROM reg WHERE ids > 1
"""

DAILY_LOAD_SQL = f"""
WITH landed AS (
  SELECT 'dados' AS feed, arquivo, linha, id_empresa, {_TS} AS ts FROM telemetry_samples
  UNION ALL SELECT 'processos', arquivo, linha, id_empresa, {_TS} FROM process_samples
),
per_line AS (
  SELECT feed, arquivo, linha, count(*) AS copies, bool_and(id_empresa IS NOT NULL AND ts IS NOT NULL) AS good,
         CAST(try_strptime(regexp_extract(arquivo, '_(\\d{{2}}_\\d{{2}}_\\d{{4}})_', 1), '%d_%m_%Y') AS DATE) AS file_day
  FROM landed GROUP BY feed, arquivo, linha
),
per_day AS (
  SELECT file_day, feed, count(DISTINCT arquivo) AS files, CAST(sum(copies) AS BIGINT) AS received,
         count(*) AS lines, count(*) FILTER (WHERE good) AS written
  FROM per_line WHERE file_day IS NOT NULL GROUP BY file_day, feed
),
dates AS (
  SELECT CAST(unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY)) AS DATE) AS file_day FROM per_day
)
SELECT file_day, feed, CASE WHEN files > 0 THEN 'loaded' ELSE 'missing' END AS status, coalesce(files, 0) AS files,
       coalesce(received, 0) AS received, coalesce(lines, 0) AS lines, coalesce(written, 0) AS written,
       coalesce(lines - written, 0) AS rejected
FROM dates CROSS JOIN (VALUES ('dados'), ('processos')) AS feeds(feed) LEFT JOIN per_day USING (file_day, feed)
"""
