"""The pipeline's results restated as plain DuckDB SQL, used to test the Spark jobs.

Each constant is one self-contained query over the source tables registered
as views under their own names (``readings``, ``sessions``, ``devices``, …).
They are written the slow, obvious way — the gold tables, for example,
recompute every passing run's whole window and keep the last write — so they
check the set-based replay of :mod:`pulsegrid.plans.replay` independently.
Run-time stamps (``loaded_at``, ``checked_at``, ``detected_at``) are left out.
"""

from __future__ import annotations

# Landing readings with UTC wall-clock timestamps and the run of each batch.
_BASE = """
r AS (
    SELECT device_id, ts, ts AT TIME ZONE 'UTC' AS t,
           CAST(heart_rate AS BIGINT) AS heart_rate, CAST(steps AS BIGINT) AS steps,
           CAST(spo2 AS BIGINT) AS spo2, CAST(battery AS BIGINT) AS battery,
           skin_temp, batch_date
    FROM readings
),
runs AS (
    SELECT batch_date AS run_date FROM readings
    UNION
    SELECT batch_date FROM sessions
),
cat_day AS (
    SELECT runs.run_date, max(s.snapshot_date) AS snapshot_date
    FROM runs JOIN (SELECT DISTINCT snapshot_date FROM devices) s ON s.snapshot_date <= runs.run_date
    GROUP BY runs.run_date
),
catalog AS (
    SELECT c.run_date, d.device_id, d.user_id, d.model, d.firmware, d.activated_on
    FROM cat_day c JOIN devices d USING (snapshot_date)
),
known AS (SELECT DISTINCT run_date, device_id FROM catalog),
classified AS (
    SELECT r.*,
           CASE
             WHEN r.device_id IS NULL OR r.ts IS NULL THEN 'null_key'
             WHEN r.t < CAST(r.batch_date - 7 AS TIMESTAMP) OR r.t >= CAST(r.batch_date + 1 AS TIMESTAMP)
               THEN 'out_of_window'
             WHEN k.device_id IS NULL THEN 'orphan_device'
             WHEN r.heart_rate IS NULL OR r.heart_rate NOT BETWEEN 30 AND 250
               OR r.spo2 IS NULL OR r.spo2 NOT BETWEEN 70 AND 100
               OR r.battery IS NULL OR r.battery NOT BETWEEN 0 AND 100
               OR r.steps < 0 THEN 'out_of_range'
           END AS quarantine_reason
    FROM r LEFT JOIN known k ON k.run_date = r.batch_date AND k.device_id = r.device_id
),
batch_valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, ts, batch_date
            ORDER BY heart_rate ASC NULLS LAST, steps ASC NULLS LAST, spo2 ASC NULLS LAST,
                     battery ASC NULLS LAST, skin_temp ASC NULLS LAST) AS rn
        FROM classified WHERE quarantine_reason IS NULL)
    WHERE rn = 1
)"""

_QUALITY = """
stats AS (
    SELECT runs.run_date AS batch_date,
           count(c.batch_date) AS batch_rows,
           count(*) FILTER (WHERE c.device_id IS NOT NULL AND c.ts IS NOT NULL) AS keyed_rows,
           count(DISTINCT (c.device_id, c.ts)) FILTER (WHERE c.device_id IS NOT NULL AND c.ts IS NOT NULL) AS distinct_keys,
           count(*) FILTER (WHERE c.quarantine_reason = 'null_key') AS n_null_key,
           count(*) FILTER (WHERE c.quarantine_reason = 'out_of_range') AS n_out_of_range,
           count(*) FILTER (WHERE c.quarantine_reason = 'orphan_device') AS n_orphan_device,
           count(*) FILTER (WHERE c.quarantine_reason = 'out_of_window') AS n_out_of_window,
           count(*) FILTER (WHERE c.quarantine_reason IS NOT NULL) AS quarantined_rows
    FROM runs LEFT JOIN classified c ON c.batch_date = runs.run_date
    GROUP BY runs.run_date
),
late AS (
    SELECT batch_date, count(*) AS valid_rows,
           count(*) FILTER (WHERE t < CAST(batch_date AS TIMESTAMP)) AS late_rows
    FROM batch_valid GROUP BY batch_date
),
active AS (
    SELECT DISTINCT run_date, device_id FROM catalog WHERE activated_on <= run_date
),
heard AS (
    SELECT DISTINCT batch_date, device_id FROM batch_valid WHERE CAST(t AS DATE) = batch_date
),
silent AS (
    SELECT a.run_date AS batch_date, count(*) AS active_devices,
           count(*) FILTER (WHERE h.device_id IS NULL) AS silent_devices
    FROM active a LEFT JOIN heard h ON h.batch_date = a.run_date AND h.device_id = a.device_id
    GROUP BY a.run_date
),
first_present AS (
    SELECT 'readings' AS table_name, baseline, column_name, first_batch FROM (
        SELECT min(batch_date) AS baseline,
               min(batch_date) FILTER (WHERE device_id IS NOT NULL) AS device_id,
               min(batch_date) FILTER (WHERE ts IS NOT NULL) AS ts,
               min(batch_date) FILTER (WHERE heart_rate IS NOT NULL) AS heart_rate,
               min(batch_date) FILTER (WHERE steps IS NOT NULL) AS steps,
               min(batch_date) FILTER (WHERE spo2 IS NOT NULL) AS spo2,
               min(batch_date) FILTER (WHERE battery IS NOT NULL) AS battery,
               min(batch_date) FILTER (WHERE skin_temp IS NOT NULL) AS skin_temp
        FROM readings
    ) UNPIVOT (first_batch FOR column_name IN (device_id, ts, heart_rate, steps, spo2, battery, skin_temp))
    UNION ALL
    SELECT 'sessions', baseline, column_name, first_batch FROM (
        SELECT min(batch_date) AS baseline,
               min(batch_date) FILTER (WHERE session_id IS NOT NULL) AS session_id,
               min(batch_date) FILTER (WHERE device_id IS NOT NULL) AS device_id,
               min(batch_date) FILTER (WHERE session_type IS NOT NULL) AS session_type,
               min(batch_date) FILTER (WHERE start_ts IS NOT NULL) AS start_ts,
               min(batch_date) FILTER (WHERE end_ts IS NOT NULL) AS end_ts
        FROM sessions
    ) UNPIVOT (first_batch FOR column_name IN (session_id, device_id, session_type, start_ts, end_ts))
),
new_columns AS (
    SELECT table_name, column_name, first_batch AS batch_date FROM first_present WHERE first_batch > baseline
),
schema_events AS (
    SELECT batch_date, count(*) AS n FROM new_columns GROUP BY batch_date
),
checks AS (
    SELECT s.batch_date, x.*
    FROM stats s
    LEFT JOIN late l USING (batch_date)
    LEFT JOIN silent si USING (batch_date)
    LEFT JOIN schema_events e USING (batch_date),
    LATERAL (VALUES
        ('duplicate_readings', 'blocking', s.keyed_rows, s.keyed_rows - s.distinct_keys, 0.05),
        ('null_key', 'blocking', s.batch_rows, s.n_null_key, 0.05),
        ('schema_change', 'warning', NULL, coalesce(e.n, 0), 0.0),
        ('out_of_range', 'warning', s.batch_rows, s.n_out_of_range, 0.0),
        ('orphan_device', 'warning', s.batch_rows, s.n_orphan_device, 0.0),
        ('out_of_window', 'warning', s.batch_rows, s.n_out_of_window, 0.0),
        ('late_arrival', 'warning', coalesce(l.valid_rows, 0), coalesce(l.late_rows, 0), 0.0),
        ('silent_devices', 'warning', coalesce(si.active_devices, 0), coalesce(si.silent_devices, 0), 0.0)
    ) AS x(check_name, severity, rows_evaluated, rows_failed, threshold)
),
quality AS (
    SELECT batch_date, check_name, severity,
           CAST(rows_evaluated AS BIGINT) AS rows_evaluated,
           CAST(rows_failed AS BIGINT) AS rows_failed,
           CASE WHEN rows_evaluated > 0
                THEN CAST((2 * CAST(rows_failed AS HUGEINT) * 10000 + rows_evaluated) // (2 * rows_evaluated)
                          AS DOUBLE) / 10000 END AS failure_rate,
           CAST(threshold AS DOUBLE) AS threshold,
           CASE WHEN severity = 'blocking' AND rows_evaluated > 0
                     AND CAST(rows_failed AS DOUBLE) / rows_evaluated > threshold THEN 'fail'
                WHEN severity = 'warning' AND rows_failed > 0 THEN 'warn'
                ELSE 'pass' END AS status
    FROM checks
),
passing AS (
    SELECT run_date FROM runs
    WHERE run_date NOT IN (SELECT batch_date FROM quality WHERE severity = 'blocking' AND status = 'fail')
)"""

# Session slots after each run: a run replaces the stored rows of an id whose
# start lies in its window, else inserts a new row. Folded per id in batch order.
_SESSIONS = """
s_cand AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT session_id, device_id, session_type, start_ts, end_ts,
               CAST((epoch_us(end_ts) - epoch_us(start_ts)) // 60000000 AS BIGINT) AS duration_min,
               batch_date,
               row_number() OVER (PARTITION BY session_id, batch_date
                                  ORDER BY start_ts, end_ts NULLS LAST, device_id NULLS LAST,
                                           session_type NULLS LAST) AS rn
        FROM sessions
        WHERE session_id IS NOT NULL
          AND start_ts AT TIME ZONE 'UTC' >= CAST(batch_date - 7 AS TIMESTAMP)
          AND start_ts AT TIME ZONE 'UTC' < CAST(batch_date + 1 AS TIMESTAMP))
    WHERE rn = 1
),
s_ver AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY batch_date) AS i,
           CAST(batch_date - 7 AS TIMESTAMP) AS ws, CAST(batch_date + 1 AS TIMESTAMP) AS we,
           {'session_id': session_id, 'device_id': device_id, 'session_type': session_type,
            'start_ts': start_ts AT TIME ZONE 'UTC', 'end_ts': end_ts AT TIME ZONE 'UTC',
            'duration_min': duration_min, 'batch_date': batch_date, 'valid_to': NULL::DATE} AS slot
    FROM s_cand
),
s_fold AS (
    WITH RECURSIVE fold(session_id, i, slots) AS (
        SELECT session_id, i, [slot] FROM s_ver WHERE i = 1
        UNION ALL
        SELECT f.session_id, v.i,
               CASE WHEN len(list_filter(f.slots, lambda s: s.valid_to IS NULL
                                          AND s.start_ts >= v.ws AND s.start_ts < v.we)) > 0
                    THEN list_concat(
                           list_transform(f.slots, lambda s: CASE
                               WHEN s.valid_to IS NULL AND s.start_ts >= v.ws AND s.start_ts < v.we
                               THEN {'session_id': s.session_id, 'device_id': s.device_id,
                                     'session_type': s.session_type, 'start_ts': s.start_ts,
                                     'end_ts': s.end_ts, 'duration_min': s.duration_min,
                                     'batch_date': s.batch_date, 'valid_to': v.batch_date}
                               ELSE s END),
                           list_transform(list_filter(f.slots, lambda s: s.valid_to IS NULL
                                          AND s.start_ts >= v.ws AND s.start_ts < v.we), lambda s: v.slot))
                    ELSE list_concat(f.slots, [v.slot]) END
        FROM fold f JOIN s_ver v ON v.session_id = f.session_id AND v.i = f.i + 1
    )
    SELECT session_id, slots FROM fold
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY i DESC) = 1
),
s_versions AS (
    SELECT unnest(slot) FROM (SELECT unnest(slots) AS slot FROM s_fold)
)"""

SILVER_READINGS_SQL = f"""
WITH {_BASE}
SELECT device_id, ts, heart_rate, steps, spo2, battery, skin_temp, batch_date
FROM batch_valid
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_date DESC) = 1
"""

QUARANTINE_SQL = f"""
WITH {_BASE}
SELECT device_id, ts, heart_rate, steps, spo2, battery, skin_temp, batch_date, quarantine_reason
FROM classified WHERE quarantine_reason IS NOT NULL
"""

DATA_QUALITY_SQL = f"""
WITH {_BASE}, {_QUALITY}
SELECT * FROM quality
"""

QUALITY_GATE_SQL = f"""
WITH {_BASE}, {_QUALITY}
SELECT batch_date, check_name, rows_evaluated, rows_failed, failure_rate
FROM quality WHERE severity = 'blocking' AND status = 'fail'
"""

RECONCILE_SQL = f"""
WITH {_BASE}, {_QUALITY},
inv AS (
    SELECT batch_date, count(*) AS invalid_duplicates FROM (
        SELECT batch_date, quarantine_reason,
               count(*) OVER (PARTITION BY batch_date, device_id, ts) AS copies
        FROM classified WHERE device_id IS NOT NULL AND ts IS NOT NULL)
    WHERE quarantine_reason IS NOT NULL AND copies > 1
    GROUP BY batch_date
)
SELECT s.batch_date, CAST(s.batch_rows AS BIGINT) AS batch_rows,
       CAST(coalesce(l.valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(s.quarantined_rows AS BIGINT) AS quarantined_rows,
       CAST(s.keyed_rows - s.distinct_keys AS BIGINT) AS duplicate_rows,
       CAST(coalesce(i.invalid_duplicates, 0) AS BIGINT) AS invalid_duplicates,
       s.batch_rows = coalesce(l.valid_rows, 0) + s.quarantined_rows + (s.keyed_rows - s.distinct_keys) AS balanced
FROM stats s LEFT JOIN late l USING (batch_date) LEFT JOIN inv i USING (batch_date)
WHERE s.batch_rows > 0
"""

SILVER_SESSIONS_SQL = f"""
WITH {_SESSIONS}
SELECT session_id, device_id, session_type, start_ts, end_ts, duration_min, batch_date
FROM s_versions WHERE valid_to IS NULL
"""

# Silver readings as stored after each passing run, restricted to that run's window.
_AS_OF = """
silver_as_of AS (
    SELECT p.run_date, b.device_id, b.ts, b.t, b.heart_rate, b.steps, b.battery, b.batch_date
    FROM passing p JOIN batch_valid b
      ON b.batch_date <= p.run_date
     AND b.t >= CAST(p.run_date - 7 AS TIMESTAMP) AND b.t < CAST(p.run_date + 1 AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY p.run_date, b.device_id, b.ts ORDER BY b.batch_date DESC) = 1
)"""

_USER_WRITES = f"""
{_BASE}, {_QUALITY}, {_SESSIONS}, {_AS_OF},
act AS (
    SELECT run_date, device_id, CAST(t AS DATE) AS metric_date,
           sum(steps) AS steps, sum(heart_rate) AS hr_sum, count(heart_rate) AS hr_count,
           min(heart_rate) AS hr_min, max(heart_rate) AS hr_max
    FROM silver_as_of GROUP BY ALL
),
sleep AS (
    SELECT p.run_date, s.device_id, CAST(s.start_ts AS DATE) AS metric_date, sum(s.duration_min) AS sleep
    FROM passing p JOIN s_versions s
      ON s.batch_date <= p.run_date AND (s.valid_to IS NULL OR s.valid_to > p.run_date)
    WHERE s.session_type = 'sleep'
    GROUP BY ALL
),
owners AS (SELECT DISTINCT run_date, device_id, user_id FROM catalog),
written AS (
    SELECT a.run_date, o.user_id, a.metric_date,
           max(a.steps) AS steps, sum(a.hr_sum) AS hr_sum, sum(a.hr_count) AS hr_count,
           min(a.hr_min) AS hr_min, max(a.hr_max) AS hr_max, max(sl.sleep) AS sleep,
           count(DISTINCT a.device_id) AS devices_reporting
    FROM act a
    JOIN owners o ON o.run_date = a.run_date AND o.device_id = a.device_id
    LEFT JOIN sleep sl ON sl.run_date = a.run_date AND sl.device_id = a.device_id AND sl.metric_date = a.metric_date
    GROUP BY ALL
)
"""

USER_METRICS_SQL = f"""
WITH {_USER_WRITES}
SELECT user_id, metric_date, CAST(steps AS BIGINT) AS steps,
       CAST((2 * CAST(hr_sum AS HUGEINT) * 10 + hr_count) // (2 * hr_count) AS DOUBLE) / 10 AS hr_avg,
       CAST(hr_min AS BIGINT) AS hr_min, CAST(hr_max AS BIGINT) AS hr_max,
       CAST(coalesce(sleep, 0) AS BIGINT) AS sleep_minutes,
       CAST(devices_reporting AS BIGINT) AS devices_reporting
FROM written
QUALIFY row_number() OVER (PARTITION BY user_id, metric_date ORDER BY run_date DESC) = 1
"""

DEVICE_HEALTH_SQL = f"""
WITH {_BASE}, {_QUALITY}, {_AS_OF},
daily AS (
    SELECT run_date, device_id, CAST(t AS DATE) AS metric_date, count(*) AS readings_count,
           sum(battery) AS battery_sum, min(battery) AS battery_min, max(ts) AS last_reading_at
    FROM silver_as_of GROUP BY ALL
),
first_day AS (SELECT run_date, min(metric_date) AS first_day FROM daily GROUP BY run_date),
grid AS (
    SELECT c.run_date, c.device_id, c.user_id, c.model, c.firmware, CAST(g.d AS DATE) AS metric_date
    FROM catalog c JOIN first_day f USING (run_date),
         LATERAL (SELECT unnest(generate_series(CAST(greatest(f.first_day, c.activated_on) AS TIMESTAMP),
                                                CAST(c.run_date AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
)
SELECT g.device_id, g.metric_date, g.user_id, g.model, g.firmware,
       CAST(coalesce(d.readings_count, 0) AS BIGINT) AS readings_count,
       CAST((2 * CAST(coalesce(d.readings_count, 0) AS HUGEINT) * 1000 + 288) // (2 * 288) AS DOUBLE) / 1000
           AS completeness,
       CASE WHEN d.readings_count > 0 THEN
            CAST((2 * CAST(d.battery_sum AS HUGEINT) * 10 + d.readings_count) // (2 * d.readings_count) AS DOUBLE) / 10
       END AS battery_avg,
       CAST(d.battery_min AS BIGINT) AS battery_min, d.last_reading_at,
       coalesce(d.readings_count, 0) > 0 AS has_signal
FROM grid g LEFT JOIN daily d USING (run_date, device_id, metric_date)
QUALIFY row_number() OVER (PARTITION BY g.device_id, g.metric_date, g.user_id ORDER BY g.run_date DESC) = 1
"""

# Declared landing types as the schema log names them.
_LANDING_TYPES = """
types(table_name, column_name, column_type) AS (VALUES
    ('readings', 'device_id', 'string'), ('readings', 'ts', 'timestamp'), ('readings', 'heart_rate', 'int'),
    ('readings', 'steps', 'int'), ('readings', 'spo2', 'int'), ('readings', 'battery', 'int'),
    ('readings', 'skin_temp', 'double'),
    ('sessions', 'session_id', 'string'), ('sessions', 'device_id', 'string'),
    ('sessions', 'session_type', 'string'), ('sessions', 'start_ts', 'timestamp'),
    ('sessions', 'end_ts', 'timestamp'))"""

SCHEMA_EVENTS_SQL = f"""
WITH {_BASE}, {_QUALITY}, {_LANDING_TYPES}
SELECT n.table_name, n.column_name, n.batch_date, t.column_type, 'added' AS change
FROM new_columns n JOIN types t USING (table_name, column_name)
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT batch_date,
       CAST(batch_date - CAST(ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lateness_days,
       count(*) AS rows,
       (batch_date - CAST(ts AT TIME ZONE 'UTC' AS DATE)) BETWEEN 0 AND 7 AS within_window
FROM readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_READINGS_SQL = """
SELECT device_id, ts, count(*) AS copies, count(DISTINCT batch_date) AS batches,
       count(DISTINCT {'h': heart_rate, 's': steps, 'o': spo2, 'b': battery, 't': skin_temp}) > 1 AS conflicting,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM readings WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY device_id, ts HAVING count(*) > 1
"""

HOT_DEVICE_LOAD_SQL = """
WITH c AS (SELECT batch_date, device_id, count(*) AS rows FROM readings GROUP BY ALL)
SELECT batch_date, device_id, rows,
       rows / sum(rows) OVER (PARTITION BY batch_date) AS share,
       CAST(dense_rank() OVER (PARTITION BY batch_date ORDER BY rows DESC) AS INTEGER) AS rank
FROM c
"""

FAILED_JOBS_SQL = """
SELECT CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS day, job_type, error_reason,
       count(DISTINCT job_id) AS jobs
FROM jobs WHERE state = 'DONE' AND error_reason IS NOT NULL
GROUP BY ALL
"""

ORPHAN_FILES_SQL = """
WITH listing AS (SELECT max(modified_at) AS now FROM cold_objects),
referenced AS (
    SELECT DISTINCT regexp_replace(file_path, '^[A-Za-z][A-Za-z0-9+.\\-]*://', '') AS p FROM cold_manifest
)
SELECT o.path, o.size_bytes
FROM cold_objects o, listing
WHERE o.entry_type = 'file' AND o.modified_at IS NOT NULL AND o.modified_at <= listing.now - INTERVAL 1 HOUR
  AND regexp_replace(o.path, '^[A-Za-z][A-Za-z0-9+.\\-]*://', '') NOT IN (SELECT p FROM referenced)
"""

STORAGE_GROWTH_SQL = """
WITH t AS (
    SELECT inventory_date, project_id, table_schema, table_name, count(*) AS partitions,
           CAST(sum(total_rows) AS BIGINT) AS total_rows,
           CAST(sum(total_logical_bytes) AS BIGINT) AS logical_bytes,
           CAST(coalesce(sum(total_logical_bytes) FILTER (WHERE storage_tier = 'LONG_TERM'), 0) AS BIGINT)
               AS long_term_bytes,
           CAST(sum(total_billable_bytes) AS BIGINT) AS billable_bytes
    FROM table_partitions GROUP BY ALL
)
SELECT *, logical_bytes - lag(logical_bytes) OVER (
    PARTITION BY project_id, table_schema, table_name ORDER BY inventory_date) AS logical_delta
FROM t
"""

COST_BY_ORIGIN_SQL = """
WITH done AS (SELECT DISTINCT * FROM jobs WHERE job_type = 'QUERY' AND state = 'DONE'),
as_of AS (SELECT max(CAST(creation_time AT TIME ZONE 'UTC' AS DATE)) AS d FROM jobs),
per_day AS (
    SELECT CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN starts_with(user_email, 'pipeline-runner') THEN 'pipeline' ELSE 'manual' END AS origin,
           count(*) AS queries, coalesce(sum(total_bytes_billed), 0) AS billed
    FROM done, as_of
    WHERE CAST(creation_time AT TIME ZONE 'UTC' AS DATE) >= CAST(date_trunc('month', as_of.d) AS DATE)
      AND CAST(creation_time AT TIME ZONE 'UTC' AS DATE) <= as_of.d
    GROUP BY ALL
)
SELECT day, origin, queries,
       CAST((2 * CAST(billed AS HUGEINT) * 100 + 1073741824) // CAST(2147483648 AS HUGEINT) AS DOUBLE) / 100
           AS gib_billed,
       CAST((2 * CAST(billed AS HUGEINT) * 25 * 10000 + 4398046511104) // CAST(8796093022208 AS HUGEINT) AS DOUBLE)
           / 10000
           AS usd
FROM per_day
ORDER BY day, origin
"""

QUARANTINE_BY_REASON_SQL = f"""
WITH {_BASE}
SELECT batch_date, quarantine_reason, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM classified WHERE quarantine_reason IS NOT NULL
GROUP BY ALL
"""

SESSION_DURATION_STATS_SQL = f"""
WITH {_SESSIONS}
SELECT session_type, CAST(start_ts AS DATE) AS start_day, count(*) AS sessions,
       avg(duration_min) AS avg_minutes, max(duration_min) AS max_minutes,
       count(*) FILTER (WHERE duration_min > 1440) AS over_day,
       count(*) FILTER (WHERE duration_min < 0) AS negative
FROM s_versions WHERE valid_to IS NULL
GROUP BY ALL
"""

COUNT_READINGS_SQL = f"""
WITH {_BASE},
silver AS (
    SELECT device_id, ts FROM batch_valid
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_date DESC) = 1
)
SELECT count(*) AS readings FROM silver
"""

ARCHIVE_PLAN_SQL = """
WITH latest AS (SELECT max(inventory_date) AS d FROM table_partitions),
parts AS (
    SELECT DISTINCT project_id, CAST(strptime(partition_id, '%Y%m%d') AS DATE) AS day
    FROM table_partitions, latest
    WHERE inventory_date = latest.d AND table_schema = 'silver' AND table_name = 'readings'
      AND regexp_full_match(partition_id, '[0-9]{8}')
)
SELECT project_id, day,
       CAST(1 + (row_number() OVER (PARTITION BY project_id ORDER BY day) - 1) // 7 AS INTEGER) AS chunk
FROM parts, latest
WHERE day < latest.d - 90
"""

QUARANTINE_RECOVERED_SQL = f"""
WITH {_BASE},
flagged AS (
    SELECT device_id, ts, min(batch_date) AS quarantined_on, arg_min(quarantine_reason, batch_date) AS quarantine_reason
    FROM classified WHERE device_id IS NOT NULL AND ts IS NOT NULL AND quarantine_reason IS NOT NULL
    GROUP BY device_id, ts
)
SELECT f.device_id, f.ts, f.quarantine_reason, f.quarantined_on, min(v.batch_date) AS recovered_on,
       CAST(min(v.batch_date) - f.quarantined_on AS INTEGER) AS delay_days
FROM flagged f JOIN batch_valid v ON v.device_id = f.device_id AND v.ts = f.ts AND v.batch_date > f.quarantined_on
GROUP BY f.device_id, f.ts, f.quarantine_reason, f.quarantined_on
"""

SESSION_VITALS_SQL = f"""
WITH {_SESSIONS},
silver AS ({SILVER_READINGS_SQL}),
s AS (SELECT *, row_number() OVER () AS row_id FROM s_versions WHERE valid_to IS NULL)
SELECT s.session_id, s.device_id, s.session_type, s.start_ts, s.end_ts, count(r.ts) AS readings,
       avg(r.heart_rate) AS hr_avg, min(r.heart_rate) AS hr_min, max(r.heart_rate) AS hr_max,
       CAST(sum(r.steps) AS BIGINT) AS steps
FROM s LEFT JOIN silver r ON r.device_id = s.device_id AND r.ts >= s.start_ts AND r.ts < s.end_ts
GROUP BY s.row_id, s.session_id, s.device_id, s.session_type, s.start_ts, s.end_ts
"""

SESSION_OVERLAPS_SQL = f"""
WITH {_SESSIONS},
s AS (
    SELECT DISTINCT session_id, device_id, lower(trim(session_type)) AS session_type, start_ts, end_ts
    FROM s_versions WHERE valid_to IS NULL AND device_id IS NOT NULL AND end_ts > start_ts
),
pairs AS (
    SELECT a.device_id, a.session_type, CAST(greatest(a.start_ts, b.start_ts) AS DATE) AS day,
           a.session_id AS id_a, b.session_id AS id_b,
           epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts)) AS shared
    FROM s a JOIN s b ON a.device_id = b.device_id AND a.session_type = b.session_type AND a.session_id < b.session_id
                     AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
)
SELECT device_id, day, session_type, count(*) AS pairs,
       list_sort(list_distinct(flatten(list([id_a, id_b])))) AS session_ids,
       max(shared) // 60000000 AS longest_overlap_min
FROM pairs GROUP BY device_id, day, session_type
"""

TABLE_QUERY_USAGE_SQL = """
WITH named AS (
    SELECT job_id, user_email, total_bytes_billed, creation_time, name,
           user_email IS NULL OR NOT starts_with(user_email, 'pipeline-runner') AS manual
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(query, '`([^`]*)`', 1))) AS name
          FROM jobs WHERE job_type = 'QUERY' AND state = 'DONE')
    WHERE regexp_full_match(name, '[^.\\s`]+[.][^.\\s`]+[.][^.\\s`]+')
),
billed AS (SELECT name, sum(b) AS b FROM (SELECT name, job_id, max(total_bytes_billed) AS b FROM named GROUP BY ALL) GROUP BY name),
used AS (
    SELECT name, count(DISTINCT job_id) AS queries, count(DISTINCT job_id) FILTER (WHERE manual) AS manual_queries,
           count(DISTINCT user_email) FILTER (WHERE manual) AS users, max(creation_time) AS last_query
    FROM named GROUP BY name
),
stored AS (
    SELECT DISTINCT project_id || '.' || table_schema || '.' || table_name AS name FROM table_partitions
    WHERE inventory_date = (SELECT max(inventory_date) FROM table_partitions)
)
SELECT split_part(name, '.', 1) AS project_id, split_part(name, '.', 2) AS table_schema, split_part(name, '.', 3) AS table_name,
       stored.name IS NOT NULL AS stored, coalesce(queries, 0) AS queries, coalesce(manual_queries, 0) AS manual_queries,
       coalesce(users, 0) AS users, CAST(coalesce(b, 0) AS BIGINT) AS bytes_billed, last_query
FROM used JOIN billed USING (name) FULL JOIN stored USING (name)
"""

METRIC_SETTLING_SQL = f"""
WITH {_USER_WRITES},
final AS (
    SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY user_id, metric_date ORDER BY run_date DESC) = 1
),
lags AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS lag_days),
stored AS (
    SELECT l.lag_days, w.* FROM written w JOIN lags l ON w.run_date <= w.metric_date + l.lag_days
    QUALIFY row_number() OVER (PARTITION BY l.lag_days, w.user_id, w.metric_date ORDER BY w.run_date DESC) = 1
)
SELECT l.lag_days, count(f.metric_date) AS user_days, count(f.metric_date) - count(s.run_date) AS missing,
       count(*) FILTER (WHERE s.run_date IS NOT NULL AND s.steps IS NOT DISTINCT FROM f.steps
           AND (2 * s.hr_sum * 10 + s.hr_count) // (2 * s.hr_count) = (2 * f.hr_sum * 10 + f.hr_count) // (2 * f.hr_count)
           AND s.hr_min = f.hr_min AND s.hr_max = f.hr_max AND coalesce(s.sleep, 0) = coalesce(f.sleep, 0)
           AND s.devices_reporting = f.devices_reporting) AS settled,
       CAST(coalesce(sum(s.steps), 0) AS DOUBLE) / nullif(CAST(sum(f.steps) AS DOUBLE), 0) AS steps_share
FROM lags l LEFT JOIN final f ON true
LEFT JOIN stored s ON s.lag_days = l.lag_days AND s.user_id IS NOT DISTINCT FROM f.user_id AND s.metric_date = f.metric_date
GROUP BY l.lag_days
"""

USER_RETENTION_SQL = f"""
WITH metrics AS ({USER_METRICS_SQL}),
span AS (SELECT min(metric_date) AS first_day, max(metric_date) AS last_day FROM metrics),
signed AS (
    SELECT user_id, max(signup_date) AS signup_date
    FROM (SELECT * FROM users WHERE user_id IS NOT NULL QUALIFY rank() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC NULLS LAST) = 1)
    GROUP BY user_id
),
weeks AS (
    SELECT u.user_id, u.signup_date, CAST(w.week_no AS INTEGER) AS week_no
    FROM signed u, span, (SELECT unnest(range(3000)) AS week_no) w
    WHERE u.signup_date + CAST(7 * w.week_no AS INTEGER) >= first_day AND u.signup_date + CAST(7 * w.week_no + 6 AS INTEGER) <= last_day
)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, week_no, count(*) AS users,
       count(*) FILTER (WHERE worn) AS active, count(*) FILTER (WHERE worn) / count(*) AS retention
FROM (SELECT w.*, EXISTS (SELECT 1 FROM metrics m WHERE m.user_id = w.user_id AND m.metric_date >= w.signup_date + 7 * w.week_no
                          AND m.metric_date < w.signup_date + 7 * w.week_no + 7) AS worn FROM weeks w)
GROUP BY ALL
"""

RESTING_HEART_RATE_SQL = f"""
WITH {_SESSIONS},
silver AS ({SILVER_READINGS_SQL}),
nights AS (
    SELECT DISTINCT r.device_id, r.ts, r.heart_rate, CAST(s.end_ts AS DATE) AS metric_date
    FROM s_versions s JOIN silver r ON r.device_id = s.device_id AND r.ts >= s.start_ts AND r.ts < s.end_ts
    WHERE s.valid_to IS NULL AND s.session_type = 'sleep'
),
owners AS (
    SELECT device_id, snapshot_date, max(user_id) AS user_id FROM devices
    GROUP BY device_id, snapshot_date HAVING count(DISTINCT user_id) = 1
),
per_night AS (
    SELECT o.user_id, n.metric_date, count(*) AS readings, median(n.heart_rate) AS resting_hr
    FROM nights n JOIN owners o ON o.device_id = n.device_id AND o.snapshot_date = n.metric_date
    GROUP BY o.user_id, n.metric_date
),
based AS (
    SELECT a.user_id, a.metric_date, a.readings, a.resting_hr,
           CASE WHEN count(b.resting_hr) >= 14 THEN avg(b.resting_hr) END AS baseline
    FROM per_night a LEFT JOIN per_night b
      ON b.user_id = a.user_id AND b.metric_date < a.metric_date AND b.metric_date >= a.metric_date - 28
    GROUP BY ALL
)
SELECT *, resting_hr - baseline >= 5 AS elevated FROM based
"""
