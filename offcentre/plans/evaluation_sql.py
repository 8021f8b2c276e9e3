"""DuckDB reference queries for the ``evaluation`` jobs."""

from offcentre.plans.sql_fragments import (
    DISTINCT_READINGS,
    FEATURE_NAMES,
    FEATURES,
    READINGS,
    SPECIMENS,
    leaves_reached,
    scored,
    silhouettes,
    sq_dist,
)

SILHOUETTE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT label) AS n_clusters, avg(silhouette) AS silhouette
FROM {silhouettes(f"SELECT 0, specimen_id, species, [{FEATURES}] FROM {SPECIMENS} WHERE species IS NOT NULL")}
"""

ROW_SILHOUETTES_SQL = f"""
WITH labelled AS {scored(SPECIMENS, "kmeans_5")}
SELECT id AS specimen_id, label AS cluster_no, neighbour AS neighbour_no, silhouette
FROM {silhouettes(f"SELECT 0, specimen_id, cluster_no, [{FEATURES}] FROM labelled")}
"""

EMBEDDING_SILHOUETTE_SQL = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT label, count(*) AS n_rows, avg(silhouette) AS mean_silhouette,
    count(*) FILTER (silhouette < 0) AS n_negative
FROM {silhouettes("SELECT 0, vec_id, label, embedding::DOUBLE[] FROM kept")}
WHERE silhouette IS NOT NULL GROUP BY label
"""

BEST_K_SQL = f"""
WITH labelled AS (
    SELECT * FROM {scored(SPECIMENS)}
    LEFT JOIN {leaves_reached(SPECIMENS, "specimen_id")} USING (specimen_id, model_name)
), scores AS (
    SELECT labelling AS model_name, avg(silhouette) AS silhouette
    FROM {silhouettes(f"SELECT model_name, specimen_id, coalesce(leaf_no, cluster_no), [{FEATURES}] FROM labelled")}
    GROUP BY ALL
)
SELECT lower(algorithm_name) AS algorithm_name, model_name, len(centres)::INT AS k, silhouette
FROM scores JOIN saved_models USING (model_name) WHERE silhouette > 0
QUALIFY row_number() OVER (PARTITION BY lower(algorithm_name) ORDER BY silhouette DESC, k, model_name) = 1
"""

MODEL_SCORECARD_SQL = f"""
WITH both_tables AS MATERIALIZED (
    SELECT 'specimens' AS source_table, specimen_id AS id, {FEATURES} FROM {SPECIMENS}
    UNION ALL SELECT 'readings', row_number() OVER (), {FEATURES} FROM {READINGS}
), labelled AS (
    SELECT source_table || ' ' || model_name AS labelling, * FROM {scored("both_tables")}
), scores AS (
    SELECT labelling, avg(silhouette) AS silhouette
    FROM {silhouettes(f"SELECT labelling, id, cluster_no, [{FEATURES}] FROM labelled")} GROUP BY ALL
)
SELECT model_name, source_table, len(centres)::INT AS k, count(*) AS n_rows, avg(sq_dist) AS mean_sq_dist,
    count(*) FILTER (sq_dist > 4) AS n_anomalies, silhouette
FROM labelled JOIN scores USING (labelling) GROUP BY ALL
"""

CLUSTER_SPECIES_AGREEMENT_SQL = f"""
WITH cells AS (
    SELECT model_name, cluster_no, species, count(*)::DOUBLE AS n
    FROM {scored(SPECIMENS)} WHERE species IS NOT NULL GROUP BY ALL
), margins AS (
    SELECT *, sum(n) OVER (PARTITION BY model_name) AS total,
        sum(n) OVER (PARTITION BY model_name, cluster_no) AS in_cluster,
        sum(n) OVER (PARTITION BY model_name, species) AS in_class,
        row_number() OVER (PARTITION BY model_name, cluster_no ORDER BY n DESC) = 1 AS is_largest
    FROM cells
), sums AS (
    SELECT model_name, total, sum(n) FILTER (is_largest) / total AS purity, sum(n * (n - 1) / 2) AS together,
        sum(n * (in_cluster - 1) / 2) AS cluster_pairs, sum(n * (in_class - 1) / 2) AS class_pairs,
        cluster_pairs * class_pairs / nullif(total * (total - 1) / 2, 0) AS expected,
        sum(n / total * ln(n * total / (in_cluster * in_class))) AS information,
        -sum(n / total * (ln(in_cluster / total) + ln(in_class / total))) / 2 AS mean_entropy
    FROM margins GROUP BY model_name, total
)
SELECT model_name, coalesce(total, 0)::BIGINT AS n_rows, purity,
    (together - expected) / nullif((cluster_pairs + class_pairs) / 2 - expected, 0) AS adjusted_rand,
    information / nullif(mean_entropy, 0) AS nmi
FROM saved_models LEFT JOIN sums USING (model_name)
"""

MODEL_COMPARISON_SQL = f"""
SELECT flat.cluster_no AS kmeans_no, leaf_no AS bisecting_no, count(*) AS n_rows,
    count(*) FILTER (flat.sq_dist > 4 AND tree.sq_dist > 4) AS n_both,
    count(*) FILTER (flat.sq_dist > 4 AND tree.sq_dist <= 4) AS n_kmeans_only,
    count(*) FILTER (flat.sq_dist <= 4 AND tree.sq_dist > 4) AS n_bisecting_only
FROM {scored(DISTINCT_READINGS, "bisecting_6")} tree
JOIN {leaves_reached(DISTINCT_READINGS, "reading_id")} USING (reading_id, model_name)
JOIN {scored(READINGS, "kmeans_5")} flat USING (reading_id)
GROUP BY ALL
"""

CLUSTER_PROFILE_SQL = f"""
SELECT cluster_no, feature, count(*) AS n_rows, min(x) AS min_value, median(x) AS median_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
FROM (
    SELECT cluster_no, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURES}]) AS x
    FROM {scored(SPECIMENS, "kmeans_5")}
) GROUP BY ALL
"""

CLUSTER_EXEMPLARS_SQL = f"""
WITH labelled AS {scored(SPECIMENS, "kmeans_5")}, ranked AS (
    SELECT *, 'core' AS side, row_number() OVER (PARTITION BY cluster_no ORDER BY sq_dist, specimen_id) AS n
    FROM labelled
    UNION ALL
    SELECT *, 'edge', row_number() OVER (PARTITION BY cluster_no ORDER BY sq_dist DESC, specimen_id)
    FROM labelled
)
SELECT cluster_no, side, n::INT AS rank_no, specimen_id, sq_dist FROM ranked WHERE n <= 5
"""

CLUSTER_DRIFT_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', measured_at)::DATE AS measured_month, cluster_no, count(*) AS n,
        avg(COLUMNS('.*_cm'))
    FROM {scored(READINGS, "kmeans_5")} WHERE measured_at IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT measured_month, (generate_subscripts(centres, 1) - 1)::INT AS cluster_no, unnest(centres) AS c
    FROM (SELECT DISTINCT measured_month FROM monthly) JOIN saved_models ON model_name = 'kmeans_5'
), trained AS (SELECT cluster_no, count(*) AS n_train FROM {scored(SPECIMENS, "kmeans_5")} GROUP BY ALL)
SELECT measured_month, cluster_no, coalesce(n, 0) AS n_rows,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY measured_month) AS new_share,
    coalesce(n_train, 0) / (SELECT sum(n_train) FROM trained) AS train_share,
    sqrt({sq_dist("c")}) AS centre_shift
FROM grid LEFT JOIN monthly USING (measured_month, cluster_no) LEFT JOIN trained USING (cluster_no)
"""
