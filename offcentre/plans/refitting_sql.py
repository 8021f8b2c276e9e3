"""DuckDB reference queries for the non-iterative ``refitting`` jobs."""

from offcentre.plans.sql_fragments import DISTINCT_READINGS, nearest, scored

MODEL_ROLLOVER_SQL = f"""
WITH RECURSIVE models AS (
    SELECT any_value(centres) FILTER (model_name = 'kmeans_5') AS olds,
        any_value(centres) FILTER (model_name = 'kmeans_7') AS news
    FROM saved_models
), pairings(heirs, cost) AS (
    SELECT []::BIGINT[], 0::DOUBLE
    UNION ALL
    SELECT list_append(heirs, heir),
        cost + list_sum([pow(olds[len(heirs) + 1][axis] - news[heir][axis], 2) FOR axis IN [1, 2, 3, 4]])
    FROM pairings, models, generate_series(1, 7) AS positions(heir)
    WHERE len(heirs) < 5 AND heir NOT IN heirs
), renumbered AS (
    SELECT [news[heir] FOR heir IN heirs || [rest FOR rest IN generate_series(1, 7) IF rest NOT IN heirs]] AS centres
    FROM (FROM pairings WHERE len(heirs) = 5 ORDER BY cost, heirs LIMIT 1), models
)
SELECT reading_id, was.cluster_no AS old_cluster_no, was.sq_dist AS old_sq_dist, was.sq_dist > 4 AS was_anomaly,
    now.cluster_no AS new_cluster_no, now.sq_dist AS new_sq_dist, now.sq_dist > 4 AS is_anomaly
FROM {scored(DISTINCT_READINGS, "kmeans_5")} was
JOIN {nearest(f"{DISTINCT_READINGS}, renumbered")} now USING (reading_id)
WHERE old_cluster_no <> new_cluster_no OR was_anomaly <> is_anomaly
"""
