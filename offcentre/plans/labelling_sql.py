"""DuckDB reference queries for the ``labelling`` jobs."""

from offcentre.plans.sql_fragments import (
    COMPLETE_READINGS,
    DISTINCT_READINGS,
    FEATURES,
    SPECIMENS,
    leaves_reached,
    scored,
)

KMEANS_ASSIGN_SQL = f"""
SELECT specimen_id, cluster_no FROM specimens LEFT JOIN {scored(SPECIMENS, "kmeans_5")} USING (specimen_id)
"""

BISECTING_ASSIGN_SQL = f"""
WITH leaves AS (SELECT * FROM {leaves_reached(SPECIMENS, "specimen_id")} WHERE model_name = 'bisecting_6')
SELECT specimen_id, node_no, leaf_no AS cluster_no FROM specimens LEFT JOIN leaves USING (specimen_id)
"""

PREVIEW_SQL = f"""
SELECT specimen_id, {FEATURES}, cluster_no FROM {scored(SPECIMENS, "kmeans_5")} ORDER BY specimen_id LIMIT 20
"""

CLUSTER_CENTERS_SQL = f"""
WITH listed AS (
    SELECT model_name, (generate_subscripts(centres, 1) - 1)::INT AS cluster_no, unnest(centres) AS c
    FROM saved_models
), counts AS (SELECT model_name, cluster_no, count(*) AS n FROM {scored(SPECIMENS)} GROUP BY ALL)
SELECT model_name, cluster_no, c[1] AS sepal_length_cm, c[2] AS sepal_width_cm, c[3] AS petal_length_cm,
    c[4] AS petal_width_cm, coalesce(n, 0) AS n_nearest
FROM listed LEFT JOIN counts USING (model_name, cluster_no)
"""

CENTER_DISTANCES_SQL = f"""
SELECT reading_id, (generate_subscripts(sq_dists, 1) - 1)::INT AS cluster_no, unnest(sq_dists) AS sq_dist
FROM {scored(COMPLETE_READINGS, "kmeans_5")}
"""

NEAREST_CENTER_SQL = f"""
SELECT reading_id, cluster_no, sq_dist, distance FROM {scored(COMPLETE_READINGS, "kmeans_5")}
"""

TREE_VS_NEAREST_SQL = f"""
SELECT reading_id, leaf_no AS tree_cluster_no, cluster_no AS nearest_cluster_no,
    sq_dists[leaf_no + 1] AS tree_sq_dist, sq_dist AS nearest_sq_dist,
    tree_sq_dist > 4 AND sq_dist <= 4 AS verdict_differs
FROM {scored(DISTINCT_READINGS, "bisecting_6")}
JOIN {leaves_reached(DISTINCT_READINGS, "reading_id")} USING (reading_id, model_name)
WHERE leaf_no <> cluster_no
"""

SPECIES_FROM_CLUSTER_SQL = f"""
WITH suggestions AS (
    SELECT cluster_no, species AS suggested_species,
        count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS support
    FROM {scored(SPECIMENS, "kmeans_5")} WHERE species IS NOT NULL GROUP BY cluster_no, species
    QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY count(*) DESC, species) = 1
)
SELECT reading_id, cluster_no, species, suggested_species, support
FROM {scored(DISTINCT_READINGS, "kmeans_5")} JOIN suggestions USING (cluster_no)
WHERE sq_dist <= 4 AND species IS DISTINCT FROM suggested_species
"""

FILL_MISSING_FEATURES_SQL = f"""
WITH vectors AS (
    SELECT DISTINCT reading_id, [if(isnan(x), NULL, x) FOR x IN [{FEATURES}]] AS xs FROM readings
), measured AS (
    SELECT *, [list_sum([(xs[i] - c[i]) * (xs[i] - c[i]) FOR i IN [1, 2, 3, 4]]) FOR c IN centres] AS sq_dists
    FROM vectors JOIN saved_models ON model_name = 'kmeans_5'
    WHERE isfinite(list_max([abs(x) FOR x IN xs]))
), labelled AS (
    SELECT *, list_min(sq_dists) AS sq_dist, list_position(sq_dists, list_min(sq_dists)) AS place FROM measured
)
SELECT reading_id,
    coalesce(xs[1], centres[place][1]) AS sepal_length_cm, coalesce(xs[2], centres[place][2]) AS sepal_width_cm,
    coalesce(xs[3], centres[place][3]) AS petal_length_cm, coalesce(xs[4], centres[place][4]) AS petal_width_cm,
    (4 - list_count(xs))::INT AS n_filled, (place - 1)::INT AS cluster_no, sq_dist, sq_dist > 4 AS is_anomaly
FROM labelled
"""
