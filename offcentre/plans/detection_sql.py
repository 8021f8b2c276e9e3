"""DuckDB reference queries for the ``detection`` jobs."""

from offcentre.plans.sql_fragments import (
    COMPLETE_READINGS,
    DISTINCT_READINGS,
    FEATURES,
    READINGS,
    SPECIMENS,
    TWO_SIGMAS,
    nearest,
    scored,
)

KMEANS_ANOMALIES_SQL = f"""
SELECT reading_id, {FEATURES}, cluster_no, sq_dist
FROM {scored(COMPLETE_READINGS, "kmeans_5")} WHERE sq_dist > 4
"""

BISECTING_ANOMALIES_SQL = f"""
SELECT reading_id, {FEATURES}, cluster_no, sq_dist
FROM {scored(COMPLETE_READINGS, "bisecting_6")} WHERE sq_dist > 4
"""

ANOMALY_REPORT_SQL = rf"""
WITH flagged AS (
    SELECT if(model_name = 'kmeans_5', 'KMeans', 'BisectingKMeans') AS algorithm, reading_id, [
        CASE WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
            WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE regexp_replace(
                if(x::VARCHAR LIKE '%.%e%', upper(x::VARCHAR),
                    [s FOR s IN [printf('%.' || n || 'E', x) FOR n IN range(1, 17)] IF s::DOUBLE = x][1]),
                'E\+?(-?)0*', 'E\1'
            )
        END FOR x IN [{FEATURES}]
    ] AS numbers
    FROM {scored(COMPLETE_READINGS, "kmeans_5", "bisecting_6")} WHERE sq_dist > 4
)
SELECT algorithm AS algorithm_name, reading_id,
    printf('Anomaly detected in row for %s: [%s]', algorithm, array_to_string(numbers, ', ')) AS message
FROM flagged
"""

OUTLINE_ANOMALIES_SQL = """
WITH cells AS (
    SELECT outline_id, species, generate_subscripts(radii, 1) AS axis, unnest(radii) AS x
    FROM petal_outlines WHERE len(radii) = 48 AND len([r FOR r IN radii IF isfinite(r)]) = 48
), main AS (
    SELECT species FROM cells WHERE species IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, species LIMIT 6
), centres AS (
    SELECT species AS name, axis, avg(x) AS mean FROM cells JOIN main USING (species) GROUP BY ALL
), gaps AS (
    SELECT outline_id, name, sum((x - mean) * (x - mean)) AS gap
    FROM cells JOIN centres USING (axis) GROUP BY ALL
)
SELECT outline_id, arg_min(name, (gap, name)) AS nearest_species, min(gap) AS sq_dist
FROM gaps GROUP BY outline_id HAVING sq_dist > 4
"""

SITE_MODEL_SCORING_SQL = f"""
WITH matched AS (
    SELECT reading_id, {FEATURES}, version_id, radius, centres
    FROM {DISTINCT_READINGS} r LEFT JOIN site_models m ON r.site_id = m.site_id AND valid_from <= measured_at
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY valid_from DESC, version_id DESC) = 1
)
SELECT reading_id, version_id, cluster_no, sq_dist, sq_dist > coalesce(radius * radius, 4) AS is_anomaly
FROM {nearest("matched")}
"""

DISTANCE_STATS_SQL = f"""
SELECT model_name, count(distance) AS n_rows, avg(distance) AS mean_distance,
    stddev_pop(distance) AS stddev_distance, {TWO_SIGMAS} AS threshold
FROM (VALUES ('kmeans_5'), ('bisecting_6')) AS models(model_name)
LEFT JOIN {scored(READINGS, "kmeans_5", "bisecting_6")} USING (model_name) GROUP BY model_name
"""

SIGMA_ANOMALIES_SQL = f"""
SELECT model_name, reading_id, distance, threshold
FROM {scored(READINGS, "kmeans_5", "bisecting_6")} JOIN ({DISTANCE_STATS_SQL}) USING (model_name)
WHERE distance > threshold
"""

CLUSTER_SIGMA_ANOMALIES_SQL = f"""
WITH limits AS (SELECT cluster_no, {TWO_SIGMAS} AS learned FROM {scored(SPECIMENS, "kmeans_5")} GROUP BY ALL)
SELECT reading_id, cluster_no, distance, coalesce(learned, 2) AS threshold
FROM {scored(READINGS, "kmeans_5")} LEFT JOIN limits USING (cluster_no) WHERE distance > threshold
"""

SITE_ROBUST_ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, median(distance) OVER (PARTITION BY site_id) AS middle
    FROM {scored(READINGS, "kmeans_5")} WHERE site_id IS NOT NULL
)
SELECT reading_id, site_id, distance,
    middle + 3 * 1.4826 * median(abs(distance - middle)) OVER (PARTITION BY site_id) AS threshold
FROM centred QUALIFY distance > threshold
"""

TRAILING_SIGMA_ANOMALIES_SQL = f"""
WITH dated AS (
    SELECT reading_id, site_id, measured_at::DATE AS measured_on, distance FROM {scored(READINGS, "kmeans_5")}
), limits AS (
    SELECT d.site_id, d.measured_on, count(*) AS n_baseline, {TWO_SIGMAS} AS threshold
    FROM (SELECT DISTINCT site_id, measured_on FROM dated) d
    JOIN dated b ON b.site_id = d.site_id AND d.measured_on - b.measured_on BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT reading_id, site_id, measured_on, n_baseline, distance, threshold
FROM dated JOIN limits USING (site_id, measured_on) WHERE n_baseline >= 10 AND distance > threshold
"""
