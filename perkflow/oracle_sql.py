"""DuckDB SQL stating what several jobs return, over views named like the input tables.

Used by the test suite to check the Spark jobs against an independent
formulation. Each constant is named for what it computes; ``ORACLE_SQL`` maps
job names to complete statements.
"""

from __future__ import annotations

# Label dimensions of the HR and sport sheets, numbered by first row (null is a label of the HR dimensions).
DIMENSIONS_CTE = """
dims AS (
  SELECT 'bu' AS dimension, name, first_row, n_rows, row_number() OVER (ORDER BY first_row) AS id
  FROM (SELECT bu AS name, min(row_no) AS first_row, count(*) AS n_rows FROM hr_sheet GROUP BY bu)
  UNION ALL
  SELECT 'movement_means', name, first_row, n_rows, row_number() OVER (ORDER BY first_row)
  FROM (SELECT movement_means AS name, min(row_no) AS first_row, count(*) AS n_rows FROM hr_sheet GROUP BY movement_means)
  UNION ALL
  SELECT 'contract_type', name, first_row, n_rows, row_number() OVER (ORDER BY first_row)
  FROM (SELECT contract_type AS name, min(row_no) AS first_row, count(*) AS n_rows FROM hr_sheet GROUP BY contract_type)
  UNION ALL
  SELECT 'sport', name, first_row, n_rows, row_number() OVER (ORDER BY first_row)
  FROM (SELECT sport AS name, min(row_no) AS first_row, count(*) AS n_rows FROM sport_sheet
        WHERE sport IS NOT NULL GROUP BY sport)
)"""

# Employees as loaded: HR rows with label ids and declared sport, keys held by exactly one candidate.
EMPLOYEES_CTE = DIMENSIONS_CTE + """,
decl AS (
  SELECT s.row_no, s.id_employee, CASE WHEN s.sport IS NULL THEN 0 ELSE d.id END AS id_sport
  FROM sport_sheet s LEFT JOIN dims d ON d.dimension = 'sport' AND d.name = s.sport
),
cand AS (
  SELECT h.*, b.id AS id_bu, m.id AS id_movement_means, c.id AS id_contract_type,
         decl.id_sport, decl.row_no AS sport_row_no
  FROM hr_sheet h
  LEFT JOIN dims b ON b.dimension = 'bu' AND b.name IS NOT DISTINCT FROM h.bu
  LEFT JOIN dims m ON m.dimension = 'movement_means' AND m.name IS NOT DISTINCT FROM h.movement_means
  LEFT JOIN dims c ON c.dimension = 'contract_type' AND c.name IS NOT DISTINCT FROM h.contract_type
  LEFT JOIN decl ON decl.id_employee IS NOT DISTINCT FROM h.id_employee
),
employees AS (
  SELECT * FROM cand
  WHERE id_employee IS NOT NULL
    AND id_employee IN (SELECT id_employee FROM cand WHERE id_employee IS NOT NULL
                        GROUP BY id_employee HAVING count(*) = 1)
)"""

# Commute distance per employee from the stored geocoder and router replies.
BENEFITS_CTE = EMPLOYEES_CTE + """,
geo AS (
  SELECT address,
         CASE WHEN c.lat IS NOT NULL AND c.lng IS NOT NULL THEN c.lat END AS lat,
         CASE WHEN c.lat IS NOT NULL AND c.lng IS NOT NULL THEN c.lng END AS lng
  FROM (SELECT DISTINCT ON (address) address, candidates[1] AS c FROM geocodes)
),
office AS (SELECT lat, lng FROM geo WHERE address = '8 allée des Cormiers, 34990 Valsenne' AND lat IS NOT NULL),
rt AS (SELECT DISTINCT ON (origin_lat, origin_lng, dest_lat, dest_lng) * FROM routes),
km AS (
  SELECT e.id_employee, CASE WHEN r.status = 'OK' THEN CAST(r.distance_m AS DOUBLE) / 1000 END AS km
  FROM employees e
  LEFT JOIN geo g ON g.address = e.address
  LEFT JOIN office o ON TRUE
  LEFT JOIN rt r ON r.origin_lat = o.lat AND r.origin_lng = o.lng AND r.dest_lat = g.lat AND r.dest_lng = g.lng
),
counts AS (
  SELECT e.id_employee, count(a.id_employee) AS n_activities
  FROM employees e LEFT JOIN activities a
    ON a.id_employee = e.id_employee AND a.start_date >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY e.id_employee
),
benefits AS (
  SELECT e.id_employee, e.last_name, e.first_name, m.name AS movement_means, k.km AS home_office_distance_km,
         CASE WHEN e.id_movement_means > 3 THEN CAST(e.income AS DOUBLE) * 5 / 100 ELSE 0.0 END AS bonus,
         COALESCE((e.id_movement_means = 3 AND k.km >= 15) OR (e.id_movement_means = 4 AND k.km >= 25), FALSE)
           AS movement_means_anomaly,
         CASE WHEN n.n_activities >= 15 THEN 5 ELSE 0 END AS extra_days,
         e.id_movement_means, e.id_bu
  FROM employees e
  JOIN dims m ON m.dimension = 'movement_means' AND m.id = e.id_movement_means
  LEFT JOIN km k ON k.id_employee = e.id_employee
  LEFT JOIN counts n ON n.id_employee = e.id_employee
)"""

EMPLOYEE_COLUMNS = ("id_employee, last_name, first_name, birth_date, hire_date, income, vacation_days, address, "
                    "id_bu, id_movement_means, id_contract_type, id_sport")

# Decoded change messages: op, ts_ms and the after/before images' ids.
DECODED_CTE = """
msgs AS (
  SELECT msg_partition, msg_offset, arrived_at, TRY(decode(value)) AS v FROM activity_changes
),
decoded AS (
  SELECT msg_partition, msg_offset, arrived_at, v,
         CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_extract(v, '$.payload') END AS p
  FROM msgs
)"""

# The current activities, replayed from the change messages.
CURRENT_CTE = DECODED_CTE + """,
ev AS (
  SELECT msg_partition, msg_offset, json_extract_string(p, '$.op') AS op,
         CAST(json_extract(p, '$.ts_ms') AS BIGINT) AS ts_ms,
         COALESCE(CAST(json_extract(p, '$.after.id') AS BIGINT), CAST(json_extract(p, '$.before.id') AS BIGINT)) AS id,
         json_extract(p, '$.after') AS a
  FROM decoded WHERE p IS NOT NULL AND json_extract_string(p, '$.op') IN ('r', 'c', 'u', 'd')
),
last AS (
  SELECT * FROM ev WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, msg_partition DESC, msg_offset DESC) = 1
),
live AS (
  SELECT id, CAST(json_extract(a, '$.id_employee') AS BIGINT) AS id_employee,
         CAST(json_extract(a, '$.id_sport') AS INT) AS id_sport, CAST(json_extract(a, '$.distance') AS DOUBLE) AS distance,
         make_timestamp(CAST(json_extract(a, '$.start_date') AS BIGINT)) AS start_date,
         make_timestamp(CAST(json_extract(a, '$.end_date') AS BIGINT)) AS end_date,
         json_extract_string(a, '$.comment') AS comment
  FROM last WHERE op <> 'd'
)"""

# Distinct 200 replies whose body is a JSON array, and their elements.
FEED_ELEMENTS_CTE = """
r AS (SELECT DISTINCT ON (id_employee, fetched_at) * FROM feed_responses),
ok AS (SELECT id_employee, fetched_at, body FROM r
       WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
el AS (SELECT id_employee, fetched_at, unnest(json_extract(body, '$[*]')) AS e FROM ok)"""

ORACLE_SQL = {
    "expect_column_type": "WITH " + FEED_ELEMENTS_CTE + """,
t AS (SELECT id_employee, fetched_at, json_extract_string(e, '$.start_date') AS s,
             json_extract_string(e, '$.end_date') AS f FROM el),
bad AS (
  SELECT id_employee, fetched_at,
         count(*) FILTER (WHERE s IS NOT NULL AND NOT (regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                          AND try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS bs,
         count(*) FILTER (WHERE f IS NOT NULL AND NOT (regexp_full_match(f, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                          AND try_strptime(replace(f, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS be
  FROM t GROUP BY id_employee, fetched_at
)
SELECT ok.id_employee, ok.fetched_at, COALESCE(bad.bs, 0) AS bad_start, COALESCE(bad.be, 0) AS bad_end,
       COALESCE(bad.bs, 0) + COALESCE(bad.be, 0) = 0 AS success
FROM ok LEFT JOIN bad ON bad.id_employee = ok.id_employee AND bad.fetched_at = ok.fetched_at""",
    "expect_values_in_set": "WITH " + FEED_ELEMENTS_CTE + """,
bad AS (
  SELECT id_employee, fetched_at,
         count(*) FILTER (WHERE json_type(e, '$.id_sport') IS NOT NULL AND json_type(e, '$.id_sport') <> 'NULL'
                          AND NOT (json_type(e, '$.id_sport') IN ('UBIGINT', 'BIGINT')
                                   AND CAST(json_extract(e, '$.id_sport') AS BIGINT) BETWEEN 1 AND 15)) AS n
  FROM el GROUP BY id_employee, fetched_at
)
SELECT ok.id_employee, ok.fetched_at, COALESCE(bad.n, 0) AS unexpected_count, COALESCE(bad.n, 0) = 0 AS success
FROM ok LEFT JOIN bad ON bad.id_employee = ok.id_employee AND bad.fetched_at = ok.fetched_at""",
    "build_dimension": "WITH " + DIMENSIONS_CTE + """
SELECT dimension, name, first_row, n_rows FROM dims WHERE dimension <> 'sport'""",
    "build_sport_dimension": "WITH " + DIMENSIONS_CTE + """
SELECT name, first_row, n_rows FROM dims WHERE dimension = 'sport'""",
    "first_seen_ids": "WITH " + DIMENSIONS_CTE + """
SELECT dimension, CAST(id AS INT) AS id, name FROM dims""",
    "normalize_hr": "WITH " + EMPLOYEES_CTE + f"""
SELECT {EMPLOYEE_COLUMNS} FROM employees""",
    "encode_foreign_keys": "WITH " + EMPLOYEES_CTE + """
SELECT DISTINCT row_no, id_bu, id_movement_means, id_contract_type FROM cand""",
    "fill_missing_sport": "WITH " + EMPLOYEES_CTE + """
SELECT row_no, id_employee, id_sport FROM decl""",
    "attach_declared_sport": "WITH " + EMPLOYEES_CTE + """
SELECT row_no, sport_row_no, id_employee, id_sport FROM cand""",
    "filter_declared_sport": "WITH " + EMPLOYEES_CTE + """
SELECT id_employee, id_sport FROM employees WHERE id_sport > 0""",
    "ordered_employee_ids": "WITH " + EMPLOYEES_CTE + """
SELECT id_employee, CAST(row_number() OVER (ORDER BY id_employee) AS INT) AS position FROM employees""",
    "check_primary_key": "WITH " + EMPLOYEES_CTE + """
SELECT id_employee, count(*) AS n_rows FROM cand GROUP BY id_employee
HAVING id_employee IS NULL OR count(*) > 1""",
    "employees_with_commute": "WITH " + EMPLOYEES_CTE + """
SELECT e.id_employee, e.last_name, e.first_name, e.income, e.id_movement_means, e.address, m.name AS movement_means
FROM employees e JOIN dims m ON m.dimension = 'movement_means' AND m.id = e.id_movement_means""",
    "drop_private_columns": "WITH " + EMPLOYEES_CTE + """
SELECT e.id_employee, e.last_name, e.first_name, m.name AS movement_means
FROM employees e JOIN dims m ON m.dimension = 'movement_means' AND m.id = e.id_movement_means""",
    "geocode_addresses": "WITH " + BENEFITS_CTE + """
SELECT a.address, g.lat, g.lng FROM (SELECT DISTINCT address FROM hr_sheet WHERE address IS NOT NULL) a
LEFT JOIN geo g ON g.address = a.address""",
    "route_km": """
SELECT origin_lat, origin_lng, dest_lat, dest_lng,
       CASE WHEN status = 'OK' THEN CAST(distance_m AS DOUBLE) / 1000 END AS km
FROM (SELECT DISTINCT ON (origin_lat, origin_lng, dest_lat, dest_lng) * FROM routes)""",
    "commute_distance": "WITH " + BENEFITS_CTE + """
SELECT id_employee, km AS home_office_distance_km FROM km""",
    "trailing_year_filter": """
SELECT * FROM activities WHERE start_date >= TIMESTAMP '2024-01-01 00:00:00'""",
    "activity_count": "WITH " + BENEFITS_CTE + """
SELECT id_employee, n_activities FROM counts""",
    "commute_bonus": "WITH " + BENEFITS_CTE + """
SELECT id_employee, bonus FROM benefits""",
    "commute_anomaly": "WITH " + BENEFITS_CTE + """
SELECT id_employee, movement_means_anomaly FROM benefits""",
    "extra_days": "WITH " + BENEFITS_CTE + """
SELECT id_employee, CASE WHEN n_activities >= 15 THEN 5 ELSE 0 END AS extra_days FROM counts""",
    "employee_benefits": "WITH " + BENEFITS_CTE + """
SELECT id_employee, last_name, first_name, movement_means, home_office_distance_km, bonus,
       movement_means_anomaly, extra_days FROM benefits""",
    "benefits_by_business_unit": "WITH " + BENEFITS_CTE + """
SELECT u.name AS bu, count(*) AS n_employees, COALESCE(sum(b.bonus), 0.0) AS total_bonus,
       count(*) FILTER (WHERE b.movement_means_anomaly) AS n_anomalies,
       count(*) FILTER (WHERE b.extra_days > 0) AS n_extra_days,
       avg(b.home_office_distance_km) AS avg_distance_km
FROM benefits b LEFT JOIN dims u ON u.dimension = 'bu' AND u.id = b.id_bu
GROUP BY u.name""",
    "commute_anomaly_report": "WITH " + BENEFITS_CTE + """
SELECT id_employee, last_name, first_name, movement_means, home_office_distance_km,
       CASE WHEN id_movement_means = 3 THEN 15.0 WHEN id_movement_means = 4 THEN 25.0 END AS limit_km
FROM benefits WHERE movement_means_anomaly""",
    "enrich_activities": "WITH " + DIMENSIONS_CTE + """
SELECT a.id, a.id_employee, d.name, a.distance, a.start_date, a.end_date, a.comment
FROM activities a LEFT JOIN dims d ON d.dimension = 'sport' AND d.id = a.id_sport""",
    "monthly_activity_by_sport": "WITH " + DIMENSIONS_CTE + """
SELECT date_trunc('month', a.start_date)::DATE AS month, d.name AS sport, count(*) AS n_activities,
       count(DISTINCT a.id_employee) AS n_employees, COALESCE(sum(a.distance / 1000), 0.0) AS total_km
FROM activities a LEFT JOIN dims d ON d.dimension = 'sport' AND d.id = a.id_sport
GROUP BY 1, 2""",
    "duplicate_activity_audit": """
SELECT id_employee, start_date, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT (id_sport, distance, end_date, comment)) = 1 AS identical
FROM activities WHERE id_employee IS NOT NULL
GROUP BY id_employee, start_date HAVING count(*) > 1""",
    "nearest_sunday": """
SELECT day, CAST(day + CAST(CASE WHEN dow <= 3 THEN -dow ELSE 7 - dow END AS INT) AS DATE) AS sunday
FROM (SELECT DISTINCT CAST(start_date AS DATE) AS day, dayofweek(CAST(start_date AS DATE)) AS dow FROM activities)""",
    "check_foreign_keys": "WITH " + EMPLOYEES_CTE + """
SELECT 'activities.id_employee' AS reference, id_employee AS value, count(*) AS n_rows FROM activities
WHERE id_employee IS NOT NULL AND id_employee NOT IN (SELECT id_employee FROM employees) GROUP BY 2
UNION ALL
SELECT 'activities.id_sport', id_sport, count(*) FROM activities
WHERE id_sport IS NOT NULL AND id_sport NOT IN (SELECT id FROM dims WHERE dimension = 'sport') GROUP BY 2
UNION ALL
SELECT 'employees.id_bu', id_bu, count(*) FROM employees
WHERE id_bu IS NOT NULL AND id_bu NOT IN (SELECT id FROM dims WHERE dimension = 'bu') GROUP BY 2
UNION ALL
SELECT 'employees.id_contract_type', id_contract_type, count(*) FROM employees
WHERE id_contract_type IS NOT NULL AND id_contract_type NOT IN (SELECT id FROM dims WHERE dimension = 'contract_type')
GROUP BY 2""",
    "change_log_daily_stats": "WITH " + DECODED_CTE + """
SELECT CAST(arrived_at AS DATE) AS arrival_date,
       CASE WHEN v IS NULL THEN 'tombstone' WHEN NOT json_valid(v) THEN 'invalid'
            WHEN p IS NULL OR json_type(p) <> 'OBJECT' THEN 'no_payload'
            ELSE json_extract_string(p, '$.op') END AS kind,
       count(*) AS n_messages
FROM decoded GROUP BY 1, 2""",
    "cdc_live_rows": "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, json_extract_string(p, '$.op') AS op, CAST(json_extract(p, '$.ts_ms') AS BIGINT) AS ts_ms
FROM decoded WHERE p IS NOT NULL AND json_type(json_extract(p, '$.after')) = 'OBJECT'""",
    "current_activities": "WITH " + CURRENT_CTE + """
SELECT * FROM live""",
    "live_activity_counts": "WITH " + BENEFITS_CTE + "," + CURRENT_CTE + """
SELECT e.id_employee, count(l.id) AS n_activities
FROM employees e LEFT JOIN live l ON l.id_employee = e.id_employee AND l.start_date >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY e.id_employee""",
}
