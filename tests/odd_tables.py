"""Edge-case variants of the smallest dataset. All added rows and malformed CSV lines are synthetic test data."""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offcentre.sources.tables import MEASUREMENTS, SCHEMAS

NAN, INF = math.nan, math.inf
# Half an hour before daylight saving time starts in the test session's time zone.
NIGHT_TIMESTAMP = datetime.datetime(2024, 3, 10, 1, 30)
OUTLIER_POINT = (30.0, 3.0, 4.0, 2.0)

EXPORT_LINES = [
    "   ",
    r'7,"5.0",3e0,.5,+1.,"  padded, with \"  "',
    "8,-Inf,3.0,4.0,2.0,#hash",
    "9,Inf,NaN,4.0,2.0,Both",
    ",30,3,4,2,\U0001f33a",
    "9007199254740993,30,3,4,2,\uff21,surplus,fields",
    '10,30,3,4,2,""',
    "11,30,3,4,2, ",
    "12",
    ",,,,,",
]
SHEET_LINES = [
    "1,1.0,1.0,1.0,1.0,A,1,TRUE,2024-01-01,2024-01-02,1,,",
    "2,NaN,Inf,4.4 cm,?,A,1,true,2024-01-01,2024-01-02 03:04:05,1,,",
    "3,Inf,NaN,,1.0,,1,true,,,,,",
    "4,1.0,1e999,-Inf,1.0,,1,true,,,,,",
    '5,.5,5.,+1e-3,"2",""' + "," * 7,
    "6, 1.0,1d,0x1p3,Infinity,A" + "," * 7,
    r'7,1,1,1,1,"A, \"b\"",-2147483649,,,,,"x,y",',
    "8,NA,1,1,1,A" + "," * 6,
    "9,1,1,1,1,A" + "," * 8,
    "," * 12,
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Add hot keys, duplicates, exact ties and extreme values, then write each table as files of shuffled rows."""
    tables = _read_tables(source_dir)
    centres = next(
        row["centres"]
        for row in tables["saved_models"]
        if row["model_name"] == "kmeans_5"
    )
    boundary_vectors = [
        centres[0],
        [centres[2][0] - 2, *centres[2][1:]],
        [(a + b) / 2 for a, b in zip(centres[0], centres[1], strict=True)],
        (0.0, -0.0, 0.0, 0.0),
        (INF, 1.0, 1.0, -INF),
        (INF, NAN, 1.0, 1.0),
        (INF, 1.0, None, 1.0),
        (None, None, None, None),
    ]
    _add_specimens(tables["specimens"], boundary_vectors)
    _add_readings(
        tables["readings"], [*boundary_vectors, (1e-4, 0.001, 2.0**-44, 150.0)]
    )
    _append_lines(tables["train_lines"], "odd.csv", EXPORT_LINES)
    for file_name in ("a b+c%20d=é/\u82b1.csv", "_hidden", "007"):
        _append_lines(tables["score_lines"], file_name, EXPORT_LINES)
    _append_lines(tables["score_lines"], "only a header.csv", [""])
    _append_lines(tables["sheet_lines"], "odd.csv", SHEET_LINES)

    hot_id = tables["readings"][-1]["reading_id"]
    _append_modified_rows(
        tables["reviews"],
        [
            {"reading_id": hot_id, "is_odd": is_anomaly}
            for is_anomaly in [False, True, None] * 20
        ],
    )
    versions = [
        {"site_id": -7, "valid_from": NIGHT_TIMESTAMP, "radius": radius}
        for radius in (50.0, None)
    ]
    _append_modified_rows(
        tables["site_models"],
        [*versions, {"site_id": -7, "centres": [list(OUTLIER_POINT)], "radius": 0.0}],
    )
    radii_cases = [
        None,
        [],
        [1.0] * 49,
        [None] + [1.0] * 47,
        [NAN] * 48,
        [1.0] * 47 + [-INF],
        *[[0.0] * 48] * 70,
    ]
    _append_modified_rows(
        tables["petal_outlines"],
        [{"radii": radii, "species": ""} for radii in radii_cases],
    )
    vectors = [
        (None, 1),
        ([1.0], 1),
        ([NAN] * 64, 1),
        ([0.5] * 64, None),
        ([0.5] * 64, 77),
    ]
    duplicates = [([0.1] * 64, label) for label in (88, 88, 88, 99, 99)]
    _append_modified_rows(
        tables["embeddings"],
        [
            {"embedding": vector, "label": label}
            for vector, label in vectors + duplicates
        ],
    )
    return _write_tables(tables, source_dir, output_dir)


def write_invalid_tables(source_dir: str, output_dir: Path) -> str:
    """Write tables with no rows valid for clustering: null measurements and vectors, and header-only CSV files."""
    tables = _read_tables(source_dir)
    null_column_by_table = {
        "specimens": "petal_width_cm",
        "readings": "sepal_length_cm",
        "petal_outlines": "radii",
        "embeddings": "embedding",
    }
    for name, column in null_column_by_table.items():
        tables[name] = [
            row | {column: None, "species": None} for row in tables[name][:5]
        ]
    for name in ("train_lines", "score_lines", "sheet_lines"):
        tables[name] = [row for row in tables[name] if row["line_no"] == 1]
    return _write_tables(tables, source_dir, output_dir)


def _add_specimens(rows: list[dict], vectors: list) -> None:
    names = ["", " ", "\U0001f33a", "\uff21", "e\u0301", "\u00e9", "10", "9"]
    _append_modified_rows(
        rows,
        [
            _to_measurement_dict(v) | {"species": n, "lot_code": n}
            for v, n in zip(vectors, names, strict=True)
        ],
    )
    for row in rows[:150]:
        row["site_id"] = -7
    _append_modified_rows(
        rows,
        [
            _to_measurement_dict((3.3, 1.9, 1.7, 0.9))
            | {"site_id": -8, "lot_code": "hot", "habitat": "bog"}
        ]
        * 300,
    )


def _add_readings(rows: list[dict], vectors: list) -> None:
    for row in rows:
        if row["reading_id"] % 2:
            row.update(site_id=-7, gauge_id=-7, plant_id=-7, habitat="unseen")
    _append_modified_rows(rows, [_to_measurement_dict(vector) for vector in vectors])
    minute_offsets = [0, 0, 30, 60, 90.001, 91, 500, 1350]
    timestamps = [
        NIGHT_TIMESTAMP + datetime.timedelta(minutes=offset)
        for offset in minute_offsets
    ]
    _append_modified_rows(
        rows,
        [
            _to_measurement_dict(OUTLIER_POINT)
            | {"site_id": -9, "plant_id": -9, "measured_at": ts}
            for ts in timestamps
        ],
    )
    _append_modified_rows(
        rows,
        [
            _to_measurement_dict(OUTLIER_POINT)
            | {"site_id": -7, "gauge_id": -7, "measured_at": NIGHT_TIMESTAMP}
        ]
        * 400,
    )
    rows += [rows[-1]] * 1200


def _append_lines(rows: list[dict], file_name: str, records: list[str]) -> None:
    header = next(row["line_text"] for row in rows if row["line_no"] == 1)
    lines = enumerate([header, *records], start=1)
    _append_modified_rows(
        rows,
        [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in lines
        ],
    )


def _to_measurement_dict(vector) -> dict:
    return dict(zip(MEASUREMENTS.columns, vector, strict=True))


def _append_modified_rows(rows: list[dict], overrides: list[dict]) -> None:
    """Append a copy of the first row for each set of overrides, assigning each a new ID."""
    id_column = next(iter(rows[0]))
    ids = itertools.count(max(row[id_column] for row in rows) + 1)
    rows += [rows[0] | override | {id_column: next(ids)} for override in overrides]


def _read_tables(source_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def _write_tables(
    tables: dict[str, list[dict]], source_dir: str, output_dir: Path
) -> str:
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        schema = pq.ParquetDataset(f"{source_dir}/{name}.parquet").schema
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)
