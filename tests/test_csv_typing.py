"""Tests for CSV files that break schema inference, using synthetic records with hand-computed expected results."""

import pytest

import offcentre
from offcentre import ClusterModel, ColumnFeatures
from offcentre.plans import end_to_end
from tests.comparing import assert_same_rows
from tests.hand_tables import make_csv_lines, write_tables

NEAR = (1.0, 0.0, 0.0, 0.0)
FAR = (3.0, 0.0, 0.0, 0.0)
FURTHER = (0.0, 0.0, 0.0, 4.0)

# Three tight clusters, all within 0.2 of the origin.
TRAINING_LINES = [f"{x},0,0,{step / 1000}" for x in (-0.1, 0, 0.1) for step in range(4)]

# Each case contains the CSV records, typed rows, species codes, and anomalies with their squared distances.
CASES = {
    "no ids": (
        [",1,0,0,0,a", ",3,0,0,0,a", ",0,0,0,4,b"],
        [(None, *NEAR, "a"), (None, *FAR, "a"), (None, *FURTHER, "b")],
        {"a": 0.0, "b": 1.0},
        [(None, *FAR, 9.0), (None, *FURTHER, 16.0)],
    ),
    "numeric species": (
        ["1,3,0,0,0,007", "2,0,0,0,4,", "3,1,0,0,0,2"],
        [(1, *FAR, "007"), (2, *FURTHER, None), (3, *NEAR, "2")],
        {"007": 0.0, "2": 1.0},
        [(1, *FAR, 9.0)],
    ),
    "unreadable number": (
        ["1,NA,0,0,4,a", "9007199254740993,3,0,0,0,a", "3,1,0,0,0,a"],
        [(1, None, 0.0, 0.0, 4.0, "a"), (2**53 + 1, *FAR, "a"), (3, *NEAR, "a")],
        {"a": 0.0},
        [(2**53 + 1, *FAR, 9.0)],
    ),
    "empty measurement": (
        ["1,3,,0,0,a", "2,1,,0,0,a"],
        [(1, 3.0, None, 0.0, 0.0, "a"), (2, 1.0, None, 0.0, 0.0, "a")],
        {"a": 0.0},
        [],
    ),
}


@pytest.mark.parametrize(
    ("job", "case"),
    [
        (end_to_end.train_and_detect, "no ids"),
        (end_to_end.train_and_detect_kmeans, "numeric species"),
        (end_to_end.train_and_detect_kmeans, "empty measurement"),
        (end_to_end.train_and_detect_sigma, "unreadable number"),
    ],
)
def test_training_handles_missing_ids_numeric_species_and_unparseable_numbers(
    spark, tmp_path, job, case
):
    records, typed_rows, _, anomalies = CASES[case]
    training_records = [
        f",{measurements},007" for measurements in [*TRAINING_LINES, "NA,0,0,0"]
    ] + [",50,0,0,0,"]
    input_dir = write_tables(
        spark,
        tmp_path,
        train_lines=make_csv_lines(training_records),
        score_lines=make_csv_lines(records),
    )
    options = {"n_sigmas": 0.5} if job is end_to_end.train_and_detect_sigma else {}
    predictions = job(spark, input_dir, **options).collect()
    assert_same_rows(
        [row[:6] for row in predictions],
        [(*row[:5], 3) for row in typed_rows if None not in row[1:]],
    )
    assert_same_rows(
        [row[:5] for row in predictions if row.is_anomaly],
        [row[:5] for row in anomalies],
    )


def test_accepts_numeric_feature_with_na_marker_and_rejects_text_feature(
    spark, tmp_path
):
    (tmp_path / "new.csv").write_text("x,colour\n9,red\nNA,blue\n0,7\n")

    def detect(feature):
        model = ClusterModel(ColumnFeatures([feature]), [[0.0]])
        return offcentre.detect_in_csv(
            spark, f"{tmp_path}/new.csv", model, f"{tmp_path}/{feature}"
        )

    detection = detect("x")
    assert (detection.n_anomalies, detection.n_set_aside) == (1, {"missing_feature": 1})
    with pytest.raises(TypeError, match="colour"):
        detect("colour")
