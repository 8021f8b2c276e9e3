"""DuckDB reference query for the only ``end_to_end`` job with an exact expected result."""

from offcentre.plans.sql_fragments import COMPLETE, FEATURES, csv_records, scored

DETECT_IN_NEW_FILES_SQL = f"""
SELECT id, {FEATURES}, sq_dist FROM {scored(csv_records("score_lines"), "bisecting_6")}
WHERE species IS NOT NULL AND {COMPLETE} AND sq_dist > 4
"""
