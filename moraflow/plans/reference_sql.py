"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant is written straight from the business rules, independently of the DataFrame code,
over views named like the input tables. The tests run both and compare the rows. The status rules
are written as three sequential passes, each reading the statuses left by the one before, which is
how the fused single-join DataFrame form must behave.
"""

# Phone text compared with service phones: trim spaces; drop one leading '0' or '#' and keep the
# next 15 characters without trailing spaces; otherwise keep the trimmed text.
_PHONE = ("CASE WHEN substring(trim({c}, ' '), 1, 1) IN ('0', '#') "
          "THEN rtrim(substring(trim({c}, ' '), 2, 15), ' ') ELSE trim({c}, ' ') END")

# Service lines that reach a non-excluded debtor link through customer, system, account and state.
_SERVICE_LINES = """
links AS (
    SELECT DISTINCT cod_luna FROM moroso
    WHERE cod_luna IS NOT NULL AND moroso NOT IN (993623, 988348, 1244113, 1170435)
),
svc_lines AS (
    SELECT c.cod_luna, rtrim(s.telefono, ' ') AS telefono, s.cod_estado, s.cod_sistema,
           s.cod_cliente, rtrim(s.cod_cuenta, ' ') AS cod_cuenta, s.cod_servicio
    FROM {services} s
    JOIN master_cliente c ON c.cod_sistema = s.cod_sistema AND c.cod_cliente = s.cod_cliente
    WHERE s.telefono IS NOT NULL
      AND c.cod_luna IN (SELECT cod_luna FROM links)
      AND c.cod_sistema IN (SELECT cod_sistema FROM core_sistema)
      AND s.cod_estado IN (SELECT cod_estado FROM core_estado_servicio)
      AND EXISTS (SELECT 1 FROM master_cuenta a
                  WHERE a.cod_sistema = s.cod_sistema AND a.cod_cliente = s.cod_cliente
                    AND rtrim(a.cod_cuenta, ' ') = rtrim(s.cod_cuenta, ' '))
),
pairs7 AS (SELECT DISTINCT cod_luna, telefono FROM svc_lines WHERE cod_estado IN (20, 22, 23, 24, 25)),
pairs8 AS (SELECT DISTINCT cod_luna, telefono FROM svc_lines WHERE cod_estado IN (30)),
pairs6 AS (SELECT DISTINCT cod_luna, telefono FROM svc_lines WHERE cod_estado IN (10, 21))"""

# Every distinct contact with its debtor link, normalized phone and the three match flags.
_CONTACT_FLAGS = """
contacts AS (
    SELECT DISTINCT detalle_id, moroso, descripcion, tipo_detalle, tipo_estado FROM detalle_moroso
),
linked AS (
    SELECT k.detalle_id, k.moroso, k.tipo_detalle, k.tipo_estado, m.cod_luna,
           """ + _PHONE.format(c="k.descripcion") + """ AS telef
    FROM contacts k LEFT JOIN moroso m ON m.moroso = k.moroso
),
flags AS (
    SELECT l.*,
      coalesce(l.tipo_detalle = 1 AND EXISTS (SELECT 1 FROM pairs7 p WHERE p.cod_luna = l.cod_luna AND p.telefono = l.telef), false) AS m7,
      coalesce(l.tipo_detalle = 1 AND EXISTS (SELECT 1 FROM pairs8 p WHERE p.cod_luna = l.cod_luna AND p.telefono = l.telef), false) AS m8,
      coalesce(l.tipo_detalle = 1 AND EXISTS (SELECT 1 FROM pairs6 p WHERE p.cod_luna = l.cod_luna AND p.telefono = l.telef), false) AS m6
    FROM linked l
)"""

# The three rules in order, each a pass over the previous pass's statuses.
_PASSES = """
pass7 AS (
    SELECT *, CASE WHEN m7 AND tipo_estado IS NOT NULL AND tipo_estado NOT IN (7) THEN 7 ELSE tipo_estado END AS s1
    FROM flags
),
pass8 AS (
    SELECT *, CASE WHEN m8 AND s1 IS NOT NULL AND s1 NOT IN (2, 8, 10) THEN 8 ELSE s1 END AS s2 FROM pass7
),
pass6 AS (
    SELECT *, CASE WHEN m6 AND s2 IS NOT NULL AND s2 NOT IN (2, 3, 6) THEN 6 ELSE s2 END AS s3 FROM pass8
)"""


def _cascade_ctes(services: str = "master_servicio") -> str:
    return _SERVICE_LINES.format(services=services) + "," + _CONTACT_FLAGS + "," + _PASSES


# Delta lines typed and checked left to right; the first failure names the reason.
_DELTA_PARSED = """
split_lines AS (
    SELECT path, run_date, line_no, line, string_split(line, '|') AS f
    FROM servicio_delta_lines WHERE line <> ''
),
fields AS (
    SELECT path, run_date, line_no, line, len(f) AS n,
           nullif(f[1], '') AS f1, nullif(f[2], '') AS f2, nullif(f[3], '') AS f3,
           nullif(f[4], '') AS f4, nullif(f[5], '') AS f5
    FROM split_lines
),
checked AS (
    SELECT *, CASE
        WHEN n <> 5 THEN 'field_count'
        WHEN f1 IS NOT NULL AND NOT regexp_full_match(f1, '[+-]?[0-9]+') THEN 'not_a_number'
        WHEN f1 IS NOT NULL AND coalesce(try_cast(f1 AS DECIMAL(38,0)) NOT BETWEEN 0 AND 255, true) THEN 'out_of_range'
        WHEN f2 IS NOT NULL AND NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'not_a_number'
        WHEN f2 IS NOT NULL AND coalesce(try_cast(f2 AS DECIMAL(38,0)) NOT BETWEEN -2147483648 AND 2147483647, true) THEN 'out_of_range'
        WHEN length(rtrim(f3, ' ')) > 10 THEN 'too_long'
        WHEN length(rtrim(f4, ' ')) > 12 THEN 'too_long'
        WHEN f5 IS NOT NULL AND NOT regexp_full_match(f5, '[+-]?[0-9]+') THEN 'not_a_number'
        WHEN f5 IS NOT NULL AND coalesce(try_cast(f5 AS DECIMAL(38,0)) NOT BETWEEN 0 AND 255, true) THEN 'out_of_range'
    END AS reject_reason
    FROM fields
),
parsed AS (
    SELECT path, run_date, line_no, line, reject_reason,
      CASE WHEN reject_reason IS NULL THEN CAST(try_cast(f1 AS DECIMAL(38,0)) AS SMALLINT) END AS cod_sistema,
      CASE WHEN reject_reason IS NULL THEN CAST(try_cast(f2 AS DECIMAL(38,0)) AS BIGINT) END AS cod_cliente,
      CASE WHEN reject_reason IS NULL THEN f3 END AS cod_cuenta,
      CASE WHEN reject_reason IS NULL THEN f4 END AS cod_servicio,
      CASE WHEN reject_reason IS NULL THEN CAST(try_cast(f5 AS DECIMAL(38,0)) AS SMALLINT) END AS cod_estado
    FROM checked
),
accepted AS (SELECT * FROM parsed WHERE reject_reason IS NULL)"""

# Today's load: the most recent run date with delta lines, and that date's accepted rows.
_DAY_DELTA = """
day AS (SELECT max(run_date) AS d FROM servicio_delta_lines),
day_rows AS (SELECT a.* FROM accepted a, day WHERE a.run_date = day.d),
day_verdict AS (
    SELECT (SELECT count(*) FROM parsed p, day WHERE p.run_date = day.d AND p.reject_reason IS NOT NULL) <= 10
       AND NOT EXISTS (
            SELECT 1 FROM day_rows
            GROUP BY cod_sistema, cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' ')
            HAVING count(*) > 1 OR bool_or(cod_sistema IS NULL OR cod_cliente IS NULL
                                           OR cod_cuenta IS NULL OR cod_servicio IS NULL)) AS ok
),
day_source AS (
    SELECT DISTINCT ON (cod_sistema, cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' '))
           cod_sistema, cod_cliente, rtrim(cod_cuenta, ' ') AS k_cuenta, rtrim(cod_servicio, ' ') AS k_servicio, cod_estado
    FROM day_rows
),
merged AS (
    SELECT s.cod_sistema, s.cod_cliente, s.cod_cuenta, s.cod_servicio,
           CASE WHEN d.k_cuenta IS NOT NULL THEN d.cod_estado ELSE s.cod_estado END AS cod_estado,
           s.telefono, s.plan, s.fecha_alta, d.k_cuenta IS NOT NULL AS matched
    FROM master_servicio s
    LEFT JOIN day_source d ON d.cod_sistema = s.cod_sistema AND d.cod_cliente = s.cod_cliente
         AND d.k_cuenta = rtrim(s.cod_cuenta, ' ') AND d.k_servicio = rtrim(s.cod_servicio, ' ')
)"""

PHONE_NORMALIZE_SQL = """
SELECT DISTINCT detalle_id, descripcion, """ + _PHONE.format(c="descripcion") + """ AS telef
FROM detalle_moroso"""

DEBTOR_EXCLUSION_FILTER_SQL = """
SELECT * FROM moroso WHERE moroso NOT IN (993623, 988348, 1244113, 1170435)"""

SERVICE_STATE_FILTER_SQL = """
SELECT * FROM master_servicio WHERE telefono IS NOT NULL AND cod_estado IN (20, 22, 23, 24, 25)"""

CONTACT_ELIGIBILITY_FILTER_SQL = "WITH " + _CONTACT_FLAGS.split(",\nflags AS")[0] + """
SELECT detalle_id, moroso, cod_luna, tipo_estado, telef FROM linked
WHERE tipo_detalle = 1 AND cod_luna IS NOT NULL AND tipo_estado IS NOT NULL AND tipo_estado NOT IN (7)"""

DEBTOR_SERVICE_PHONES_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + """
SELECT cod_luna, telefono FROM pairs7"""

UNLISTED_SERVICE_PHONES_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + """
SELECT p.cod_luna, p.telefono,
       (SELECT count(DISTINCT m.moroso) FROM moroso m
        WHERE m.cod_luna = p.cod_luna AND m.moroso NOT IN (993623, 988348, 1244113, 1170435)) AS debtors
FROM pairs6 p
WHERE p.telefono <> '' AND NOT EXISTS (
    SELECT 1 FROM detalle_moroso k JOIN moroso m ON m.moroso = k.moroso
    WHERE k.tipo_detalle = 1 AND m.cod_luna = p.cod_luna AND """ + _PHONE.format(c="k.descripcion") + """ = p.telefono)"""

CONTACT_DEBTOR_JOIN_SQL = """
WITH contacts AS (
    SELECT DISTINCT detalle_id, moroso, descripcion, tipo_detalle, tipo_estado FROM detalle_moroso
)
SELECT k.detalle_id, k.moroso, m.moroso IS NOT NULL AS debtor_found, m.cod_luna, k.tipo_detalle,
       k.tipo_estado, """ + _PHONE.format(c="k.descripcion") + """ AS telef
FROM contacts k LEFT JOIN moroso m ON m.moroso = k.moroso"""

CONTACT_PHONE_MATCH_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + "," + _CONTACT_FLAGS + """
SELECT detalle_id, moroso, cod_luna, telef FROM flags WHERE m7"""

DISTINCT_PHONE_KEYS_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + """,
keyed AS (
    SELECT 7 AS rule_status, * FROM svc_lines WHERE cod_estado IN (20, 22, 23, 24, 25)
    UNION ALL SELECT 8, * FROM svc_lines WHERE cod_estado IN (30)
    UNION ALL SELECT 6, * FROM svc_lines WHERE cod_estado IN (10, 21)
)
SELECT CAST(rule_status AS INTEGER) AS rule_status, cod_luna, telefono,
       CAST(count(DISTINCT (cod_sistema, cod_cliente, cod_cuenta, cod_servicio)) AS BIGINT) AS services
FROM keyed GROUP BY rule_status, cod_luna, telefono"""

CONTACT_PASS_FLAGS_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + "," + _CONTACT_FLAGS + """
SELECT detalle_id, cod_luna, telef, m7 AS in_7, m8 AS in_8, m6 AS in_6
FROM flags WHERE tipo_detalle = 1 AND cod_luna IS NOT NULL"""

CONTACT_STATUS_PASS_7_SQL = "WITH " + _cascade_ctes() + """
SELECT detalle_id, tipo_estado AS status_before, s1 AS status_after FROM pass7"""

CONTACT_STATUS_PASS_8_SQL = "WITH " + _cascade_ctes() + """
SELECT detalle_id, tipo_estado AS status_before,
       CASE WHEN m8 AND tipo_estado IS NOT NULL AND tipo_estado NOT IN (2, 8, 10) THEN 8 ELSE tipo_estado END AS status_after
FROM flags"""

CONTACT_STATUS_PASS_6_SQL = "WITH " + _cascade_ctes() + """
SELECT detalle_id, tipo_estado AS status_before,
       CASE WHEN m6 AND tipo_estado IS NOT NULL AND tipo_estado NOT IN (2, 3, 6) THEN 6 ELSE tipo_estado END AS status_after
FROM flags"""

CONTACT_STATUS_CASCADE_SQL = "WITH " + _cascade_ctes() + """
SELECT detalle_id, tipo_estado AS status_before, s3 AS status_after,
       m7 AS matched_7, m8 AS matched_8, m6 AS matched_6
FROM pass6"""

CASCADE_TRANSITION_COUNTS_SQL = "WITH " + _cascade_ctes() + """
SELECT tipo_estado AS status_before, s3 AS status_after, CAST(count(*) AS BIGINT) AS contacts
FROM pass6 GROUP BY ALL"""

STATUS_DISTRIBUTION_SQL = "WITH " + _cascade_ctes() + """,
both_sides AS (
    SELECT tipo_estado AS status, 1 AS b, 0 AS a FROM pass6
    UNION ALL SELECT s3, 0, 1 FROM pass6
)
SELECT status, CAST(sum(b) AS BIGINT) AS before, CAST(sum(a) AS BIGINT) AS after
FROM both_sides GROUP BY status"""

EXCLUDED_DEBTOR_SPILLOVER_SQL = "WITH " + _cascade_ctes() + """
SELECT detalle_id, moroso, cod_luna, tipo_estado AS status_before, s3 AS status_after
FROM pass6
WHERE moroso IN (993623, 988348, 1244113, 1170435) AND tipo_estado IS DISTINCT FROM s3"""

DELTA_FILE_PARSE_SQL = "WITH " + _DELTA_PARSED + """
SELECT path, run_date, line_no, cod_sistema, cod_cliente, cod_cuenta, cod_servicio, cod_estado,
       reject_reason
FROM parsed"""

DELTA_REJECT_SUMMARY_SQL = "WITH " + _DELTA_PARSED + """,
counts AS (
    SELECT run_date, reject_reason, count(*) AS lines FROM parsed
    WHERE reject_reason IS NOT NULL GROUP BY ALL
)
SELECT run_date, reject_reason, CAST(lines AS BIGINT) AS lines,
       sum(lines) OVER (PARTITION BY run_date) > 10 AS fails
FROM counts"""

DELTA_KEY_VIOLATIONS_SQL = "WITH " + _DELTA_PARSED + """
SELECT run_date, cod_sistema, cod_cliente, rtrim(cod_cuenta, ' ') AS cod_cuenta,
       rtrim(cod_servicio, ' ') AS cod_servicio,
       CASE WHEN cod_sistema IS NULL OR cod_cliente IS NULL OR cod_cuenta IS NULL OR cod_servicio IS NULL
            THEN 'null_key' ELSE 'duplicate' END AS violation,
       CAST(count(*) AS BIGINT) AS lines
FROM accepted
GROUP BY run_date, cod_sistema, cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' '),
         cod_cuenta IS NULL, cod_servicio IS NULL
HAVING count(*) > 1 OR bool_or(cod_sistema IS NULL OR cod_cliente IS NULL OR cod_cuenta IS NULL OR cod_servicio IS NULL)"""

DELTA_UNMATCHED_KEYS_SQL = "WITH " + _DELTA_PARSED + """
SELECT path, run_date, line_no, cod_sistema, cod_cliente, cod_cuenta, cod_servicio, cod_estado
FROM accepted a
WHERE NOT EXISTS (
    SELECT 1 FROM master_servicio s
    WHERE s.cod_sistema = a.cod_sistema AND s.cod_cliente = a.cod_cliente
      AND rtrim(s.cod_cuenta, ' ') = rtrim(a.cod_cuenta, ' ')
      AND rtrim(s.cod_servicio, ' ') = rtrim(a.cod_servicio, ' '))"""

PRIMARY_KEY_CHECK_SQL = """
SELECT cod_sistema, cod_cliente, rtrim(cod_cuenta, ' ') AS cod_cuenta, rtrim(cod_servicio, ' ') AS cod_servicio,
       CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN cod_sistema IS NULL OR cod_cliente IS NULL OR rtrim(cod_cuenta, ' ') IS NULL
                 OR rtrim(cod_servicio, ' ') IS NULL THEN 'null_key' ELSE 'duplicate' END AS violation
FROM master_servicio
GROUP BY cod_sistema, cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' ')
HAVING count(*) > 1 OR cod_sistema IS NULL OR cod_cliente IS NULL
    OR rtrim(cod_cuenta, ' ') IS NULL OR rtrim(cod_servicio, ' ') IS NULL"""

DEBTOR_KEY_CHECK_SQL = """
SELECT moroso, CAST(count(*) AS BIGINT) AS rows FROM moroso
GROUP BY moroso HAVING count(*) > 1 OR moroso IS NULL"""

SERVICE_STATE_MERGE_SQL = "WITH " + _DELTA_PARSED + "," + _DAY_DELTA + """
SELECT * FROM merged"""

SERVICE_STATE_CHANGE_LOG_SQL = "WITH " + _DELTA_PARSED + "," + _DAY_DELTA + """
SELECT DISTINCT s.cod_sistema, s.cod_cliente, rtrim(s.cod_cuenta, ' ') AS cod_cuenta,
       rtrim(s.cod_servicio, ' ') AS cod_servicio, s.cod_estado AS state_before, d.cod_estado AS state_after,
       s.cod_estado IS DISTINCT FROM d.cod_estado AS changed
FROM master_servicio s
JOIN day_source d ON d.cod_sistema = s.cod_sistema AND d.cod_cliente = s.cod_cliente
     AND d.k_cuenta = rtrim(s.cod_cuenta, ' ') AND d.k_servicio = rtrim(s.cod_servicio, ' ')"""

DAILY_SERVICE_UPDATE_SQL = "WITH " + _DELTA_PARSED + "," + _DAY_DELTA + """
SELECT cod_sistema, cod_cliente, cod_cuenta, cod_servicio, cod_estado, telefono, plan, fecha_alta
FROM merged WHERE (SELECT ok FROM day_verdict)"""

DAILY_CONTACT_UPDATE_SQL = "WITH " + _DELTA_PARSED + "," + _DAY_DELTA + "," + _cascade_ctes("merged") + """
SELECT detalle_id, moroso, tipo_estado AS status_before, s3 AS status_after
FROM pass6 WHERE (SELECT ok FROM day_verdict)"""

# Feeds: the expected files of each run date of the run log.
_MANIFEST = """
run_dates AS (SELECT DISTINCT run_date FROM run_log),
templates AS (
    SELECT 0 AS position, 'TRAN_DEUDA_$$$.zip' AS template
    UNION ALL SELECT 1, 'MASTER_SERVICIO_DELTA_$$$.txt'
),
manifest AS (
    SELECT run_date, CAST(position AS INTEGER) AS position,
           replace(template, '$$$', strftime(run_date, '%d%m')) AS remote_name,
           'landing/' || strftime(run_date, '%Y-%m-%d') || '/' || replace(template, '$$$', strftime(run_date, '%d%m')) AS path,
           replace(replace(template, '$$$', strftime(run_date, '%d%m')), '.zip', '.txt') AS extracted_name
    FROM run_dates, templates
),
remote AS (SELECT * FROM landing_listing WHERE side = 'remote')"""

DATED_FEED_MANIFEST_SQL = "WITH " + _MANIFEST + """
SELECT * FROM manifest"""

FEED_ARRIVAL_GATE_SQL = "WITH " + _MANIFEST + """,
per_file AS (
    SELECT m.run_date, m.position, max(r.modified) AS last_modified, count(r.path) > 0 AS present
    FROM manifest m LEFT JOIN remote r ON r.path = m.path GROUP BY ALL
)
SELECT run_date, CAST(count(*) AS INTEGER) AS expected, CAST(sum(present::INTEGER) AS INTEGER) AS present,
       sum(present::INTEGER) = count(*) AS ready, max(last_modified) AS last_modified
FROM per_file GROUP BY run_date"""

INCREMENTAL_FILE_SELECT_SQL = "WITH " + _MANIFEST + """,
names AS (SELECT DISTINCT remote_name AS file_name FROM manifest),
candidates AS (
    SELECT r.file_name, arg_max(r.path, r.modified) AS path, max(r.modified) AS modified,
           arg_max(r.size_bytes, r.modified) AS size_bytes
    FROM remote r JOIN names n ON n.file_name = r.file_name GROUP BY r.file_name
),
locals AS (SELECT file_name, max(modified) AS local_modified FROM landing_listing WHERE side = 'local' GROUP BY file_name)
SELECT c.file_name, c.path, c.modified, c.size_bytes, l.local_modified
FROM candidates c LEFT JOIN locals l ON l.file_name = c.file_name
WHERE l.local_modified IS NULL OR l.local_modified < c.modified"""

LATE_FEED_FILES_SQL = "WITH " + _MANIFEST + """,
firsts AS (
    SELECT m.run_date, m.position, m.remote_name, min(r.modified) AS first_modified
    FROM manifest m JOIN remote r ON r.path = m.path GROUP BY ALL
)
SELECT run_date, position, remote_name AS file_name, first_modified,
       CAST(date_diff('day', run_date, CAST(first_modified AS DATE)) AS INTEGER) AS days_late
FROM firsts WHERE CAST(first_modified AS DATE) > run_date"""

FEED_COMPLETENESS_CALENDAR_SQL = "WITH " + _MANIFEST + """
SELECT m.run_date, m.position, count(r.path) > 0 AS present,
       CAST(count(DISTINCT r.modified) AS INTEGER) AS versions,
       min(r.modified) AS first_modified, max(r.modified) AS last_modified,
       arg_max(r.size_bytes, r.listed_at) AS final_size
FROM manifest m LEFT JOIN remote r ON r.path = m.path
GROUP BY m.run_date, m.position"""

# Run log: runs, their marks truncated to seconds, and the attempt that counts per date.
_RUNS = """
runs AS (
    SELECT run_date, run_id, attempt, count(*) AS marks, bool_or(stage = 'report_sent') AS completed,
           min(ts) FILTER (WHERE stage = 'download_start') AS download_start,
           min(ts) FILTER (WHERE stage = 'download_end') AS download_end,
           min(ts) FILTER (WHERE stage = 'debt_start') AS debt_start,
           min(ts) FILTER (WHERE stage = 'debt_end') AS debt_end,
           min(ts) FILTER (WHERE stage = 'service_end') AS service_end
    FROM run_log GROUP BY ALL
),
latest AS (
    SELECT * FROM runs r
    WHERE attempt = (SELECT max(attempt) FROM runs x WHERE x.run_date = r.run_date)
)"""

STAGE_DURATIONS_SQL = """
SELECT run_id, mark_seq, run_date, attempt, stage,
       lead(stage) OVER w AS next_stage,
       date_trunc('second', ts) AS stage_start,
       CAST(epoch(date_trunc('second', lead(ts) OVER w)) - epoch(date_trunc('second', ts)) AS BIGINT) AS seconds
FROM run_log
WINDOW w AS (PARTITION BY run_id ORDER BY mark_seq)"""

LATEST_RUN_ATTEMPT_SQL = "WITH " + _RUNS + """
SELECT l.run_date, l.run_id, l.attempt,
       CAST((SELECT count(DISTINCT attempt) FROM runs x WHERE x.run_date = l.run_date) AS INTEGER) AS attempts,
       CAST(l.marks AS INTEGER) AS marks, l.completed
FROM latest l"""

STAGE_DURATION_STATS_SQL = "WITH " + _RUNS + """,
durations AS (""" + STAGE_DURATIONS_SQL + """
)
SELECT stage, CAST(count(*) AS BIGINT) AS runs, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       CAST(avg(seconds) AS DOUBLE) AS avg_seconds
FROM durations WHERE seconds IS NOT NULL AND run_id IN (SELECT run_id FROM latest)
GROUP BY stage"""

TRANSFER_TIME_APPORTION_SQL = "WITH " + _MANIFEST + "," + _RUNS + """,
files AS (
    SELECT m.run_date, m.position, arg_max(r.size_bytes, r.listed_at) AS size_bytes
    FROM manifest m JOIN remote r ON r.path = m.path GROUP BY ALL
),
run AS (
    SELECT run_date, arg_max(download_start, attempt) AS ds, arg_max(download_end, attempt) AS de
    FROM runs WHERE download_start IS NOT NULL AND download_end IS NOT NULL GROUP BY run_date
),
shares AS (
    SELECT f.run_date, f.position, f.size_bytes, date_trunc('second', r.ds) AS start,
           epoch(date_trunc('second', r.de)) - epoch(date_trunc('second', r.ds)) AS elapsed,
           CASE WHEN sum(f.size_bytes) OVER (PARTITION BY f.run_date) = 0 THEN NULL
                ELSE f.size_bytes / sum(f.size_bytes) OVER (PARTITION BY f.run_date) END AS share
    FROM files f JOIN run r ON r.run_date = f.run_date
)
SELECT run_date, position, size_bytes, CAST(share AS DOUBLE) AS share,
       start + to_microseconds(CAST(round(elapsed * coalesce(sum(share) OVER (PARTITION BY run_date ORDER BY position
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) * 1000000) AS BIGINT)) AS download_start,
       CAST(round_even(elapsed * share, 0) AS BIGINT) AS download_seconds,
       CAST(size_bytes // 1024 AS BIGINT) AS size_kib
FROM shares"""

LOAD_REPORT_SQL = "WITH " + _MANIFEST + "," + _RUNS + """,
files AS (
    SELECT m.run_date, m.position, m.path, arg_max(r.size_bytes, r.listed_at) AS size_bytes,
           arg_max(r.modified, r.listed_at) AS modified
    FROM manifest m JOIN remote r ON r.path = m.path GROUP BY ALL
),
complete AS (SELECT run_date FROM files GROUP BY run_date HAVING count(*) = 2),
run AS (
    SELECT * FROM latest WHERE download_start IS NOT NULL AND download_end IS NOT NULL
      AND debt_start IS NOT NULL AND debt_end IS NOT NULL AND service_end IS NOT NULL
),
shares AS (
    SELECT f.*, r.debt_start, r.debt_end, r.service_end, date_trunc('second', r.download_start) AS start,
           epoch(date_trunc('second', r.download_end)) - epoch(date_trunc('second', r.download_start)) AS elapsed,
           f.size_bytes / sum(f.size_bytes) OVER (PARTITION BY f.run_date) AS share
    FROM files f JOIN run r ON r.run_date = f.run_date
    WHERE f.run_date IN (SELECT run_date FROM complete)
)
SELECT run_date, position,
       replace(regexp_extract(path, '[^/]+$'), '.zip', '.txt') AS file_name,
       strftime(modified, '%I:%M:%S %p') AS seen_at,
       start + to_microseconds(CAST(round(elapsed * coalesce(sum(share) OVER (PARTITION BY run_date ORDER BY position
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) * 1000000) AS BIGINT)) AS download_start,
       CAST(round_even(elapsed * share, 0) AS BIGINT) AS download_seconds,
       format('{:,}', size_bytes // 1024) AS size_kib,
       date_trunc('second', CASE WHEN position = 0 THEN debt_start ELSE debt_end END) AS stage_start,
       CAST(epoch(date_trunc('second', CASE WHEN position = 0 THEN debt_end ELSE service_end END))
            - epoch(date_trunc('second', CASE WHEN position = 0 THEN debt_start ELSE debt_end END)) AS BIGINT) AS stage_seconds
FROM shares"""

# Export: the previous working day of each run date (Monday goes back three days).
_REPORT_DATES = """
report_map AS (
    SELECT run_date,
           CASE WHEN isodow(run_date) = 1 THEN run_date - 3 ELSE run_date - 1 END AS report_date
    FROM (SELECT DISTINCT run_date FROM run_log)
)"""

PREVIOUS_WORKING_DAY_SQL = "WITH " + _REPORT_DATES + """
SELECT run_date, report_date, '10_' || strftime(report_date, '%Y%m%d') || '.txt' AS file_name FROM report_map"""

EXPORT_SUPPLEMENT_SQL = "WITH " + _REPORT_DATES + """
SELECT e.activity_date, e.line, e.recorded_at,
       CASE WHEN e.activity_date IN (SELECT report_date FROM report_map) THEN 'late' ELSE 'no_run' END AS reason
FROM export_activity e
WHERE e.client_id = 15
  AND e.activity_date BETWEEN (SELECT min(report_date) FROM report_map) AND (SELECT max(report_date) FROM report_map)
  AND NOT EXISTS (SELECT 1 FROM report_map r WHERE r.report_date = e.activity_date AND e.recorded_at < r.run_date)"""

REPORT_SLICE_SQL = "WITH " + _REPORT_DATES + """
SELECT e.* FROM export_activity e
WHERE e.client_id = 15
  AND e.activity_date = (SELECT report_date FROM report_map WHERE run_date = (SELECT max(run_date) FROM run_log))"""

DAILY_EXPORT_SQL = "WITH " + _REPORT_DATES + """
SELECT '10_' || strftime(e.activity_date, '%Y%m%d') || '.txt' AS file_name, coalesce(e.line, '') AS line
FROM export_activity e
WHERE e.client_id = 15
  AND e.activity_date = (SELECT report_date FROM report_map WHERE run_date = (SELECT max(run_date) FROM run_log))"""

REPORT_TEXT_EXPORT_SQL = DAILY_EXPORT_SQL

MULTI_DATE_EXPORT_SQL = "WITH " + _REPORT_DATES + """
SELECT m.run_date, '10_' || strftime(m.report_date, '%Y%m%d') || '.txt' AS file_name, coalesce(e.line, '') AS line
FROM report_map m JOIN export_activity e ON e.activity_date = m.report_date AND e.client_id = 15"""

EXPORT_LINE_COUNTS_SQL = "WITH " + _REPORT_DATES + """
SELECT m.run_date, '10_' || strftime(m.report_date, '%Y%m%d') || '.txt' AS file_name,
       CAST(count(e.activity_date) AS BIGINT) AS lines
FROM report_map m LEFT JOIN export_activity e ON e.activity_date = m.report_date AND e.client_id = 15
GROUP BY m.run_date, m.report_date"""

# Diagnostics.
ORPHAN_CONTACTS_SQL = """
SELECT DISTINCT detalle_id, moroso, tipo_detalle, tipo_estado, descripcion FROM detalle_moroso d
WHERE NOT EXISTS (SELECT 1 FROM moroso m WHERE m.moroso = d.moroso)"""

SERVICES_MISSING_REFERENCES_SQL = """
WITH flagged AS (
    SELECT s.cod_sistema, s.cod_cliente, rtrim(s.cod_cuenta, ' ') AS cod_cuenta, s.cod_servicio,
      NOT EXISTS (SELECT 1 FROM master_cliente c WHERE c.cod_sistema = s.cod_sistema AND c.cod_cliente = s.cod_cliente) AS no_customer,
      s.cod_sistema NOT IN (SELECT cod_sistema FROM core_sistema) AS no_system,
      NOT EXISTS (SELECT 1 FROM master_cuenta a WHERE a.cod_sistema = s.cod_sistema AND a.cod_cliente = s.cod_cliente
                  AND rtrim(a.cod_cuenta, ' ') = rtrim(s.cod_cuenta, ' ')) AS no_account,
      s.cod_estado IS NULL OR s.cod_estado NOT IN (SELECT cod_estado FROM core_estado_servicio) AS no_state
    FROM master_servicio s
)
SELECT cod_sistema, cod_cliente, cod_cuenta, cod_servicio, bool_or(no_customer) AS no_customer,
       bool_or(no_system) AS no_system, bool_or(no_account) AS no_account, bool_or(no_state) AS no_state
FROM flagged GROUP BY cod_sistema, cod_cliente, cod_cuenta, cod_servicio
HAVING bool_or(no_customer OR no_system OR no_account OR no_state)"""

SHARED_LINK_FANOUT_SQL = """
WITH svc AS (
    SELECT DISTINCT s.cod_sistema, s.cod_cliente, rtrim(s.cod_cuenta, ' ') AS cod_cuenta, s.cod_servicio
    FROM master_servicio s
    WHERE EXISTS (SELECT 1 FROM master_cuenta a WHERE a.cod_sistema = s.cod_sistema AND a.cod_cliente = s.cod_cliente
                  AND rtrim(a.cod_cuenta, ' ') = rtrim(s.cod_cuenta, ' '))
),
cust AS (SELECT DISTINCT cod_luna, cod_sistema, cod_cliente FROM master_cliente WHERE cod_luna IS NOT NULL)
SELECT m.cod_luna, CAST(count(DISTINCT m.moroso) AS BIGINT) AS debtors,
  CAST((SELECT count(*) FROM cust c WHERE c.cod_luna = m.cod_luna) AS BIGINT) AS customers,
  CAST((SELECT count(*) FROM svc s JOIN cust c ON c.cod_sistema = s.cod_sistema AND c.cod_cliente = s.cod_cliente
        WHERE c.cod_luna = m.cod_luna) AS BIGINT) AS services
FROM moroso m WHERE m.cod_luna IS NOT NULL GROUP BY m.cod_luna"""

DUPLICATE_CONTACT_PHONES_SQL = """
WITH phones AS (
    SELECT DISTINCT detalle_id, moroso, tipo_estado, """ + _PHONE.format(c="descripcion") + """ AS telef
    FROM detalle_moroso WHERE tipo_detalle = 1
)
SELECT moroso, telef, CAST(count(DISTINCT detalle_id) AS BIGINT) AS contacts,
       CAST(count(DISTINCT tipo_estado) AS BIGINT) AS statuses
FROM phones WHERE telef IS NOT NULL AND telef <> ''
GROUP BY moroso, telef HAVING count(DISTINCT detalle_id) >= 2"""

PHONE_STATE_CONFLICTS_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + """,
all_pairs AS (SELECT cod_luna, telefono FROM pairs7 UNION SELECT * FROM pairs8 UNION SELECT * FROM pairs6),
flagged AS (
    SELECT a.cod_luna, a.telefono,
           EXISTS (SELECT 1 FROM pairs7 p WHERE p.cod_luna = a.cod_luna AND p.telefono = a.telefono) AS in_7,
           EXISTS (SELECT 1 FROM pairs8 p WHERE p.cod_luna = a.cod_luna AND p.telefono = a.telefono) AS in_8,
           EXISTS (SELECT 1 FROM pairs6 p WHERE p.cod_luna = a.cod_luna AND p.telefono = a.telefono) AS in_6
    FROM all_pairs a
)
SELECT * FROM flagged WHERE in_7::INTEGER + in_8::INTEGER + in_6::INTEGER >= 2"""

CONTACT_MATCH_COVERAGE_SQL = "WITH " + _SERVICE_LINES.format(services="master_servicio") + "," + _CONTACT_FLAGS + """
SELECT m.moroso, m.cod_luna,
       CAST(count(f.detalle_id) AS BIGINT) AS contacts,
       CAST(count(f.detalle_id) FILTER (WHERE f.tipo_detalle = 1) AS BIGINT) AS phones,
       CAST(count(f.detalle_id) FILTER (WHERE f.tipo_detalle = 1 AND (f.m7 OR f.m8 OR f.m6)) AS BIGINT) AS matched
FROM moroso m LEFT JOIN flags f ON f.moroso = m.moroso
GROUP BY m.moroso, m.cod_luna"""

# Streaming queries whose final result equals a batch computation.
DELTA_STREAM_VALIDATE_SQL = "WITH " + _DELTA_PARSED + """,
per_key AS (
    SELECT run_date, reject_reason IS NULL AS ok, count(*) AS n,
           bool_or(cod_sistema IS NULL OR cod_cliente IS NULL OR cod_cuenta IS NULL OR cod_servicio IS NULL) AS has_null
    FROM parsed
    GROUP BY run_date, reject_reason IS NULL, cod_sistema, cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' '),
             cod_cuenta IS NULL, cod_servicio IS NULL
),
per_date AS (
    SELECT run_date,
           CAST(sum(n) FILTER (WHERE ok) AS BIGINT) AS accepted,
           CAST(coalesce(sum(n) FILTER (WHERE NOT ok), 0) AS BIGINT) AS rejected,
           CAST(coalesce(sum(CASE WHEN NOT ok THEN 0 WHEN has_null THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS key_violations
    FROM per_key GROUP BY run_date
)
SELECT run_date, coalesce(accepted, 0) AS accepted, rejected, key_violations,
       CASE WHEN rejected > 10 OR key_violations > 0 THEN 'failed' ELSE 'ok' END AS verdict
FROM per_date"""

ARRIVAL_GATE_STREAM_SQL = "WITH " + _MANIFEST + """,
firsts AS (
    SELECT m.run_date, m.position, m.remote_name, min(r.listed_at) AS first_listed
    FROM manifest m LEFT JOIN remote r ON r.path = m.path GROUP BY ALL
)
SELECT run_date, max(first_listed) AS ready_at, arg_max(remote_name, (first_listed, position)) AS last_file
FROM firsts GROUP BY run_date HAVING count(first_listed) = count(*)"""
