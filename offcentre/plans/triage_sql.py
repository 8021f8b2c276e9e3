"""DuckDB reference queries for the ``triage`` jobs."""

from offcentre.plans.sql_fragments import (
    DISTINCT_READINGS,
    FEATURE_NAMES,
    FEATURES,
    scored,
)

TOP_ANOMALIES_PER_SITE_SQL = f"""
SELECT site_id, site_name,
    (row_number() OVER (PARTITION BY site_id ORDER BY sq_dist DESC, reading_id))::INT AS rank_no,
    reading_id, sq_dist
FROM {scored(DISTINCT_READINGS, "kmeans_5")} LEFT JOIN sites USING (site_id)
WHERE site_id IS NOT NULL AND sq_dist > 4 QUALIFY rank_no <= 10
"""

ANOMALY_EXPLANATIONS_SQL = f"""
WITH gaps AS (
    SELECT reading_id, cluster_no, sq_dist, unnest(range(4)) AS axis, unnest({FEATURE_NAMES}) AS main_feature,
        unnest([{FEATURES}]) - unnest(centres[cluster_no + 1]) AS deviation
    FROM {scored(DISTINCT_READINGS, "kmeans_5")} WHERE sq_dist > 4
)
SELECT * EXCLUDE (axis), deviation * deviation / sq_dist AS main_share FROM gaps
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY abs(deviation) DESC, axis) = 1
"""

ANOMALY_RATE_ROLLUP_SQL = f"""
WITH flagged AS (
    SELECT district, site_id, measured_at::DATE AS measured_on,
        if(isnan(sq_dist), NULL, sq_dist > 4) AS is_anomaly
    FROM {scored("readings", "kmeans_5")} LEFT JOIN sites USING (site_id)
)
SELECT CASE grouping(district, site_id, measured_on)
        WHEN 0 THEN 'day' WHEN 1 THEN 'site' WHEN 3 THEN 'district' ELSE 'all' END AS grain,
    district, site_id, measured_on, count(*) AS n_rows, count(*) - count(is_anomaly) AS n_unscored,
    count(*) FILTER (is_anomaly) AS n_anomalies, avg(is_anomaly::INT) AS anomaly_rate
FROM flagged GROUP BY ROLLUP (district, site_id, measured_on) HAVING n_rows > 0
"""

ANOMALY_RUNS_SQL = f"""
WITH numbered AS (
    SELECT *, sum((sq_dist <= 4)::INT) OVER (PARTITION BY gauge_id ORDER BY measured_at, reading_id) AS run_no
    FROM {scored(DISTINCT_READINGS, "kmeans_5")} WHERE gauge_id IS NOT NULL AND measured_at IS NOT NULL
)
SELECT gauge_id, arg_min(reading_id, (measured_at, reading_id)) AS first_reading_id,
    min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n_readings,
    max(sq_dist) AS max_sq_dist
FROM numbered WHERE sq_dist > 4 GROUP BY gauge_id, run_no HAVING n_readings >= 3
"""
