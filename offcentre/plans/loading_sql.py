"""DuckDB reference queries for the ``loading`` jobs."""

from offcentre.plans.sql_fragments import (
    FEATURES,
    codes,
    csv_fields,
    csv_records,
    scored,
)
from offcentre.sources.tables import CSV_MEASUREMENTS

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf"

CSV_SCAN_SQL = f"SELECT id, {FEATURES}, species FROM {csv_records('score_lines')}"

LOAD_AND_ENCODE_CSV_SQL = f"""
WITH records AS {csv_records("train_lines")}
SELECT id, {FEATURES}, species_index FROM records JOIN {codes("records", "species")} USING (species)
"""

PREVIEW_ENCODED_SQL = f"""
SELECT (row_number() OVER (ORDER BY id, {FEATURES}, species_index))::INT AS row_no, *
FROM ({LOAD_AND_ENCODE_CSV_SQL}) QUALIFY row_no <= 20
"""

CSV_INFER_SCHEMA_SQL = rf"""
WITH lines AS (
    SELECT 'train_lines' AS source_table, * FROM train_lines
    UNION ALL SELECT 'score_lines', * FROM score_lines
    UNION ALL SELECT 'sheet_lines', * FROM sheet_lines
), cells AS (
    SELECT source_table, line_no, (generate_subscripts(fields, 1) - 1)::INT AS column_no, unnest(fields) AS v
    FROM {csv_fields("lines")}
), types AS (
    SELECT source_table, column_no, count(*) AS n_values, CASE
        WHEN bool_and(v SIMILAR TO '[+-]?\d+' AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(v SIMILAR TO '[+-]?\d+' AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(v SIMILAR TO '[+-]?0*\d{{1,38}}') THEN 'decimal'
        WHEN bool_and(v SIMILAR TO '{_NUMBER_PATTERN}') THEN 'double'
        WHEN bool_and(v SIMILAR TO '\d{{4}}-\d\d-\d\d' AND try_cast(v AS DATE) IS NOT NULL) THEN 'date'
        WHEN bool_and(v SIMILAR TO '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?'
            AND try_cast(v AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' END AS fitting
    FROM cells WHERE line_no > 1 AND v IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT source_table, column_no, v AS column_name, coalesce(n_values, 0) AS n_values,
    coalesce(fitting, 'string') AS inferred_type,
    inferred_type NOT IN ('date', 'timestamp', 'string') AS usable_as_feature
FROM cells LEFT JOIN types USING (source_table, column_no) WHERE line_no = 1
"""

CSV_VALIDATE_SQL = f"""
WITH faults AS (
    SELECT line_id, fields,
        list_position([v NOT SIMILAR TO '{_NUMBER_PATTERN}' FOR v IN fields[2:5]], true) AS unreadable,
        list_position([v IS NULL OR v = 'NaN' FOR v IN fields[2:5]], true) AS missing,
        list_position([isinf(try_cast(v AS DOUBLE)) FOR v IN fields[2:5]], true) AS infinite
    FROM {csv_fields("sheet_lines")} WHERE line_no > 1
)
SELECT line_id,
    CASE WHEN len(fields) <> 13 THEN 'field_count'
        WHEN unreadable > 0 THEN 'not_a_number'
        WHEN missing > 0 THEN 'missing_feature'
        WHEN infinite > 0 THEN 'infinite_feature'
        WHEN fields[6] IS NULL THEN 'no_species'
        ELSE 'ok' END AS status,
    CASE WHEN status NOT IN ('field_count', 'ok')
        THEN {[*CSV_MEASUREMENTS.columns, "Species"]}[coalesce(unreadable, missing, infinite, 5)]
    END AS bad_column
FROM faults
"""

SHEET_ANOMALIES_SQL = f"""
SELECT line_id, id, {FEATURES}, cluster_no, sq_dist
FROM {scored(csv_records("sheet_lines"), "bisecting_6")} JOIN ({CSV_VALIDATE_SQL}) USING (line_id)
WHERE status = 'ok' AND sq_dist > 4
"""
