"""DuckDB reference queries that compute the final results of the ``streams`` jobs in a single batch."""

from offcentre.plans.sql_fragments import (
    COMPLETE,
    COMPLETE_READINGS,
    DISTINCT_READINGS,
    READINGS,
    TWO_SIGMAS,
    csv_records,
    scored,
)

INCREMENTAL_SCORING_SQL = f"""
WITH verdicts AS (SELECT DISTINCT reading_id, cluster_no, sq_dist FROM {scored(COMPLETE_READINGS, "kmeans_5")})
SELECT DISTINCT reading_id, date_trunc('month', uploaded_at)::DATE AS upload_month, cluster_no, sq_dist,
    CASE WHEN sq_dist > 4 THEN 'anomaly' WHEN sq_dist <= 4 THEN 'normal' ELSE 'unscored' END AS verdict
FROM readings LEFT JOIN verdicts USING (reading_id)
"""

STREAM_ANOMALIES_SQL = f"""
SELECT DISTINCT reading_id, site_id, measured_at, cluster_no, sq_dist
FROM {scored(COMPLETE_READINGS, "kmeans_5")} WHERE sq_dist > 4
"""

STREAM_ANOMALY_WINDOWS_SQL = f"""
WITH windowed AS (
    SELECT site_id, sq_dist > 4 AS is_anomaly,
        time_bucket(INTERVAL 6 HOUR, measured_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {scored(READINGS, "kmeans_5")} WHERE site_id IS NOT NULL AND measured_at IS NOT NULL
)
SELECT site_id, window_start, count(*) AS n_rows, count(*) FILTER (is_anomaly) AS n_anomalies,
    avg(is_anomaly::INT) AS anomaly_rate
FROM windowed GROUP BY ALL
"""

STREAM_DISTANCE_STATS_SQL = f"""
SELECT cluster_no, count(*) AS n_rows, avg(distance) AS mean_distance,
    stddev_pop(distance) AS stddev_distance, max(distance) AS max_distance, {TWO_SIGMAS} AS threshold
FROM {scored(READINGS, "kmeans_5")} GROUP BY cluster_no
"""

STREAM_PLANT_STATUS_SQL = f"""
SELECT plant_id, reading_id, measured_at, cluster_no, sq_dist, sq_dist > 4 AS is_anomaly
FROM {scored(READINGS, "kmeans_5")} WHERE plant_id IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY measured_at DESC, reading_id DESC) = 1
"""

STREAM_ANOMALY_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT site_id, measured_at,
        measured_at - lag(measured_at) OVER (PARTITION BY site_id ORDER BY measured_at) AS gap
    FROM {scored(DISTINCT_READINGS, "kmeans_5")}
    WHERE sq_dist > 4 AND site_id IS NOT NULL AND measured_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY site_id ORDER BY measured_at) AS n
    FROM gaps
)
SELECT site_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n_anomalies
FROM numbered GROUP BY site_id, n
"""

STREAM_CSV_SCORING_SQL = f"""
WITH flagged AS (
    SELECT file_name, CASE WHEN species IS NOT NULL AND {COMPLETE} THEN sq_dist > 4 END AS is_anomaly
    FROM {scored(csv_records("score_lines"), "bisecting_6")}
)
SELECT file_name, count(*) AS n_records, count(*) - count(is_anomaly) AS n_skipped,
    count(*) FILTER (is_anomaly) AS n_anomalies
FROM flagged GROUP BY file_name
"""
