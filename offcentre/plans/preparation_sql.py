"""DuckDB reference queries for the ``preparation`` jobs."""

from offcentre.plans.sql_fragments import COMPLETE, FEATURE_NAMES, FEATURES, codes

STRING_INDEX_SQL = f"SELECT * FROM {codes('specimens', 'lot_code')}"

SKIP_INVALID_CATEGORIES_SQL = """
SELECT specimen_id, species IS NOT NULL AND habitat IS NOT NULL AND lot_code IS NOT NULL AS kept,
    CASE WHEN species IS NULL THEN 'species' WHEN habitat IS NULL THEN 'habitat'
        WHEN lot_code IS NULL THEN 'lot_code' END AS dropped_by
FROM specimens
"""

ENCODE_STRING_COLUMNS_SQL = f"""
SELECT specimen_id, site_id, {FEATURES}, bloom_count, potted, species_index, habitat_index, lot_code_index
FROM specimens
JOIN {codes("specimens", "species")} USING (species)
JOIN {codes("specimens", "habitat", "species")} USING (habitat)
JOIN {codes("specimens", "lot_code", "species", "habitat")} USING (lot_code)
"""

ENCODE_WITH_TRAINING_CODES_SQL = f"""
WITH kinds AS {codes("specimens", "species")}, places AS {codes("specimens", "habitat", "species")}
SELECT reading_id,
    coalesce(kinds.species_index, (SELECT count(*) FROM kinds)) AS species_index,
    coalesce(places.habitat_index, (SELECT count(*) FROM places)) AS habitat_index,
    kinds.species_index IS NULL OR places.habitat_index IS NULL AS has_unseen
FROM readings LEFT JOIN kinds USING (species) LEFT JOIN places USING (habitat)
WHERE species IS NOT NULL AND habitat IS NOT NULL
"""

CATEGORY_CODE_DRIFT_SQL = f"""
WITH trained(column_name, category, n_rows, train_code) AS (
    SELECT 'species', * FROM {codes("specimens", "species")}
    UNION ALL SELECT 'habitat', * FROM {codes("specimens", "habitat", "species")}
), fresh(column_name, category, n_rows, new_code) AS (
    SELECT 'species', * FROM {codes("readings", "species")}
    UNION ALL SELECT 'habitat', * FROM {codes("readings", "habitat", "species")}
)
SELECT column_name, category, train_code, new_code,
    CASE WHEN train_code = new_code THEN 'same' WHEN train_code <> new_code THEN 'changed'
        WHEN new_code IS NULL THEN 'train_only' ELSE 'new_only' END AS status
FROM trained FULL JOIN fresh USING (column_name, category)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT specimen_id, [{FEATURES}, potted::DOUBLE, bloom_count::DOUBLE] AS features
FROM specimens WHERE {COMPLETE} AND potted IS NOT NULL AND bloom_count IS NOT NULL
"""

FEATURE_AUDIT_SQL = f"""
WITH both_tables AS (
    SELECT 'specimens' AS source_table, specimen_id AS id, {FEATURES} FROM specimens
    UNION ALL SELECT 'readings', reading_id, {FEATURES} FROM readings
), cells AS (
    SELECT source_table, id, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURES}]) AS x
    FROM (VALUES ('specimens'), ('readings')) AS names(source_table) LEFT JOIN both_tables USING (source_table)
)
SELECT source_table, feature, count(id) - count(x) AS n_null, count(*) FILTER (isnan(x)) AS n_nan,
    count(*) FILTER (isinf(x)) AS n_infinite, count(finite) AS n_finite, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM cells) GROUP BY ALL
"""
