"""DuckDB SQL fragments shared by the ``*_sql`` modules, which define expected job results for the tests.

These reference queries are written for clarity and are not intended to run at scale.
"""

from offcentre.sources.tables import MEASUREMENTS

FEATURES = ", ".join(MEASUREMENTS.columns)
FEATURE_NAMES = str(list(MEASUREMENTS.columns))
FINITE = " AND ".join(f"isfinite({name})" for name in MEASUREMENTS.columns)
COMPLETE = " AND ".join(f"NOT isnan({name})" for name in MEASUREMENTS.columns)

SPECIMENS = f"(SELECT * FROM specimens WHERE {FINITE})"
READINGS = f"(SELECT * FROM readings WHERE {FINITE})"
DISTINCT_READINGS = f"(SELECT DISTINCT * FROM readings WHERE {FINITE})"
COMPLETE_READINGS = f"(SELECT * FROM readings WHERE {COMPLETE})"

TWO_SIGMAS = "least(greatest(avg(distance), min(distance)), max(distance)) + 2 * stddev_pop(distance)"


def sq_dist(centre: str) -> str:
    """Build an expression for the squared distance from a row's measurements to the SQL list ``centre``."""
    diffs = (
        f"({name} - {centre}[{idx}])"
        for idx, name in enumerate(MEASUREMENTS.columns, start=1)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def nearest(relation: str) -> str:
    """Build a subquery that adds ``sq_dists``, ``sq_dist``, ``distance`` and ``cluster_no`` based on ``centres``."""
    return f"""(
        SELECT *, list_min(sq_dists) AS sq_dist, sqrt(list_min(sq_dists)) AS distance,
            (list_position(sq_dists, list_min(sq_dists)) - 1)::INT AS cluster_no
        FROM (SELECT *, list_transform(centres, lambda c: {sq_dist("c")}) AS sq_dists FROM {relation})
    )"""


def scored(relation: str, *model_names: str) -> str:
    """Build a subquery that scores rows with ``nearest`` against each named saved model (all by default)."""
    join_condition = (
        f"model_name IN {list(model_names)}"
        if model_names
        else "model_name IS NOT NULL"
    )
    return nearest(f"{relation} JOIN saved_models ON {join_condition}")


def leaves_reached(relation: str, key: str) -> str:
    """Build a subquery for the leaf ``node_no`` and ``leaf_no`` (cluster number) per ``key`` and saved tree."""
    return f"""(
        WITH RECURSIVE nodes AS (SELECT model_name, unnest(tree_nodes, max_depth := 2) FROM saved_models),
        walk AS (
            SELECT {key}, {FEATURES}, model_name, node_no FROM {relation} JOIN nodes ON node_no = 1
            UNION ALL
            SELECT {key}, {FEATURES}, walk.model_name,
                if({sq_dist("low.centre")} <= {sq_dist("high.centre")}, low.node_no, high.node_no)
            FROM walk
            JOIN nodes low ON low.model_name = walk.model_name AND low.node_no = 2 * walk.node_no
            JOIN nodes high ON high.model_name = walk.model_name AND high.node_no = 2 * walk.node_no + 1
        )
        SELECT {key}, model_name, node_no, cluster_no AS leaf_no
        FROM walk JOIN nodes USING (model_name, node_no) WHERE cluster_no IS NOT NULL
    )"""


def silhouettes(points: str) -> str:
    """Build a subquery for each point's ``neighbour`` cluster and ``silhouette`` score within its labelling.

    ``points`` is a query that returns ``(labelling, id, label, vector)`` rows.
    """
    return f"""(
        WITH cells AS (
            SELECT labelling, id, label, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x
            FROM ({points}) AS points(labelling, id, label, vector)
        ), clusters AS (
            SELECT labelling, label AS other, axis, count(*) AS size, var_pop(x) AS variance,
                least(greatest(avg(x), min(x)), max(x)) AS mean
            FROM cells GROUP BY ALL
        ), gaps AS (
            SELECT labelling, id, label, other, size, sum((x - mean) * (x - mean) + variance) AS gap
            FROM cells JOIN clusters USING (labelling, axis) GROUP BY ALL
        ), sides AS (
            SELECT labelling, id, label,
                max(gap * size / (size - 1)) FILTER (other = label AND size > 1) AS a,
                min(gap) FILTER (other <> label) AS b,
                arg_min(other, (gap, other)) FILTER (other <> label) AS neighbour
            FROM gaps GROUP BY ALL
        )
        SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
            ELSE (b - a) / greatest(a, b) END AS silhouette
        FROM sides
    )"""


def csv_fields(table: str) -> str:
    """Build a subquery that parses each non-blank CSV line into unquoted ``fields``. Empty fields become null."""
    return rf"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        ) AS fields
        FROM {table} WHERE trim(line_text) <> ''
    )"""


def csv_records(table: str) -> str:
    """Build a subquery that parses the first six fields of each CSV record into typed columns."""
    casts = (
        f"try_cast(fields[{idx}] AS DOUBLE) AS {name}"
        for idx, name in enumerate(MEASUREMENTS.columns, 2)
    )
    return f"""(
        SELECT line_id, file_name, try_cast(fields[1] AS BIGINT) AS id, {", ".join(casts)}, fields[6] AS species
        FROM {csv_fields(table)} WHERE line_no > 1
    )"""


def codes(table: str, col_name: str, *preceding_cols: str) -> str:
    """Build a subquery that indexes a column's values by descending frequency.

    Rows with a null in ``col_name`` or any of ``preceding_cols`` are excluded from the counts.
    """
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (*preceding_cols, col_name)
    )
    return f"""(
        SELECT {col_name}, count(*) AS n_rows,
            (row_number() OVER (ORDER BY count(*) DESC, {col_name}) - 1)::DOUBLE AS {col_name}_index
        FROM {table} WHERE {not_null_filter} GROUP BY {col_name}
    )"""
