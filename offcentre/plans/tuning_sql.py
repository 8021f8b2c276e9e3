"""DuckDB reference queries for the ``tuning`` jobs."""

from offcentre.plans.sql_fragments import DISTINCT_READINGS, READINGS, scored

_LATEST_VERDICTS = """(
    SELECT reading_id, is_odd FROM reviews WHERE is_odd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

THRESHOLD_SWEEP_SQL = f"""
WITH rated AS (
    SELECT distance, avg(distance) OVER () AS mean, stddev_pop(distance) OVER () AS deviation,
        unnest([1, 1.5, 2, 2.5, 3, 4]::DOUBLE[]) AS setting
    FROM {scored(READINGS, "kmeans_5")}
), flagged AS (
    SELECT distance, setting, unnest(['radius', 'sigma']) AS rule_name,
        unnest([setting, mean + setting * deviation]) AS threshold
    FROM rated
)
SELECT rule_name, setting, threshold, count(*) FILTER (distance > threshold) AS n_flagged,
    n_flagged / count(*) AS flagged_share
FROM flagged GROUP BY rule_name, setting, threshold
"""

LEARN_RADIUS_FROM_REVIEWS_SQL = f"""
WITH verdicts AS {_LATEST_VERDICTS}, trials AS (
    SELECT cluster_no, is_odd, distance, unnest(range(1, 41)) / 4 AS radius
    FROM {scored(DISTINCT_READINGS, "kmeans_5")} JOIN verdicts USING (reading_id)
), outcomes AS (
    SELECT cluster_no, radius, count(*) AS n_labelled,
        count(*) FILTER (distance > radius AND is_odd) AS tp,
        count(*) FILTER (distance > radius AND NOT is_odd) AS fp,
        count(*) FILTER (distance <= radius AND is_odd) AS fn
    FROM trials GROUP BY ALL
)
SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1 FROM outcomes
QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY f1 DESC, radius) = 1
"""

VERDICT_SCORECARD_SQL = f"""
SELECT model_name, count(*) AS n_labelled, count(*) FILTER (sq_dist > 4 AND is_odd) AS tp,
    count(*) FILTER (sq_dist > 4 AND NOT is_odd) AS fp, count(*) FILTER (sq_dist <= 4 AND is_odd) AS fn,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    avg(is_odd::INT) FILTER (sq_dist > 4) AS "precision", avg((sq_dist > 4)::INT) FILTER (is_odd) AS recall
FROM {scored(DISTINCT_READINGS)} JOIN {_LATEST_VERDICTS} USING (reading_id) GROUP BY model_name
"""
