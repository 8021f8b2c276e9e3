"""Tests for the train and detect jobs and their CLI, using small files with known results."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.clustering import GaussianMixtureModel, KMeansModel

import offcentre
from offcentre import ClusterModel, ColumnFeatures, Detector, RadiusRule, SigmaRule, cli
from offcentre.sources.local import create_local_dataframe

CORNERS = [(0, 0), (20, 0), (0, 50), (20, 50)]
FEATURES = ["Leaf.Length", "leaf `width`"]
HEADER = "Id,Leaf.Length,leaf `width`,Kind.Name"
TWO_CENTRE_MODEL = ClusterModel(ColumnFeatures(["x", "y"]), [[0, 0], [10, 0]])


@pytest.fixture
def training_csv(tmp_path):
    noise = np.random.default_rng(0).uniform(-0.5, 0.5, size=(80, 2))
    points = np.tile(CORNERS, (20, 1)) + noise
    records = [
        f"{i},{x},{y},{'rare' if i % 10 == 0 else 'usual'}"
        for i, (x, y) in enumerate(points)
    ]
    path = tmp_path / "training.csv"
    path.write_text(
        "\n".join([HEADER, *records, "80,1,,usual", "81,Inf,1,usual", "82,99,99,"])
    )
    return str(path)


@pytest.fixture
def new_csv(tmp_path):
    path = tmp_path / "new rows.csv"
    records = [
        "1,0,0,rare",
        "2,20,50,rare",
        "3,10,25,usual",
        "4,NaN,0,rare",
        "5,Inf,0,novel",
        "6,99,99,",
    ]
    path.write_text("\n".join([HEADER, *records]))
    return str(path)


def read_report_lines(spark, output_dir) -> list[str]:
    return sorted(
        row.value for row in spark.read.text(f"{output_dir}/detection/report").collect()
    )


@pytest.mark.parametrize(
    ("algorithm", "shown"),
    [("KMEANS", "KMeans"), ("bisectingkmeans", "BisectingKMeans")],
)
def test_train_and_detect(spark, training_csv, new_csv, tmp_path, algorithm, shown):
    training, detection = offcentre.train_and_detect(
        spark, training_csv, new_csv, FEATURES, algorithm, str(tmp_path)
    )
    assert training.sweep.best_k == 4
    assert training.n_set_aside == {
        "null_category": 1,
        "missing_feature": 1,
        "infinite_feature": 1,
    }
    assert training.labelled.columns == [
        "Id",
        *FEATURES,
        "Kind.Name_index",
        "cluster_no",
    ]
    assert (
        len({(row.Id % 4, row.cluster_no) for row in training.labelled.collect()}) == 4
    )
    assert (detection.n_anomalies, detection.n_set_aside) == (
        2,
        {"null_category": 1, "missing_feature": 1},
    )
    assert {row.Id: row.problem for row in detection.set_aside.collect()} == {
        4: "missing_feature",
        6: "null_category",
    }
    assert {row.Id: row["Kind.Name_index"] for row in detection.verdicts.collect()} == {
        1: 1,
        2: 1,
        3: 0,
        5: 2,
    }
    assert read_report_lines(spark, tmp_path) == [
        f"Anomaly detected in row for {shown}: [10.0, 25.0]",
        f"Anomaly detected in row for {shown}: [Infinity, 0.0]",
    ]


def test_category_codes_can_be_refitted_on_new_data(spark, new_csv, tmp_path):
    model = ClusterModel(ColumnFeatures(["Kind.Name_index"]), [[0.0]])
    detection = offcentre.detect_in_csv(
        spark, new_csv, model, str(tmp_path), relearn_codes=True
    )
    assert {row.Id: row.sq_dist for row in detection.verdicts.collect()} == {
        1: 0,
        2: 0,
        4: 0,
        5: 1,
        3: 4,
    }


def test_cli_trains_then_detects_with_saved_model(
    spark, training_csv, new_csv, tmp_path, capsys
):
    train_args = [
        "--algorithm",
        "kmeans",
        "--max-k",
        "5",
        "--standardise",
        "--features",
        *FEATURES,
    ]
    cli.main(["train", training_csv, "--output", str(tmp_path), *train_args])
    cli.main(
        [
            "detect",
            new_csv,
            "--model",
            f"{tmp_path}/training/model",
            "--radius",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.index("row_no")
        < stdout.index("Kind.Name_index")
        < stdout.index("cluster_no")
    )
    assert "Found 2 anomalies" in stdout
    assert read_report_lines(spark, tmp_path)[0].endswith("[10.0, 25.0]")


def test_cli_runs_builtin_job(spark, tiny_dir, tmp_path):
    cli.main(["run", "preview", tiny_dir, "--output", f"{tmp_path}/preview"])
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 20


def test_invalid_arguments_are_rejected_before_reading_files(spark, tmp_path):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(ValueError, match="Unknown algorithm"):
        offcentre.train_and_detect(
            spark, missing_path, missing_path, FEATURES, "dbscan", missing_path
        )
    with pytest.raises(ValueError, match="non-empty list"):
        offcentre.train_and_detect(
            spark, missing_path, missing_path, [], "kmeans", missing_path
        )
    with pytest.raises(ValueError, match="No model"):
        offcentre.detect_in_csv(spark, missing_path, None, missing_path)
    with pytest.raises(TypeError, match="ClusterModel"):
        offcentre.detect_in_csv(spark, missing_path, "kmeans", missing_path)
    with pytest.raises(ValueError, match="was trained on"):
        offcentre.detect_in_csv(
            spark, missing_path, TWO_CENTRE_MODEL, missing_path, features=["y", "x"]
        )
    with pytest.raises(ValueError, match="non-empty list"):
        offcentre.detect_in_csv(spark, missing_path, KMeansModel(), missing_path)
    with pytest.raises(TypeError, match="GaussianMixtureModel"):
        offcentre.detect_in_csv(
            spark, missing_path, GaussianMixtureModel(), missing_path, features=FEATURES
        )
    with pytest.raises(ValueError, match="negative"):
        RadiusRule(-1.0)
    with pytest.raises(TypeError, match="n_sigmas"):
        SigmaRule()


@pytest.mark.parametrize(
    ("name", "error"),
    [("absent", ValueError), ("kind", TypeError), ("seen", TypeError)],
)
def test_features_must_be_present_and_numeric(spark, tmp_path, name, error):
    df = create_local_dataframe(spark, [], "kind string, seen timestamp")
    with pytest.raises(error, match=name):
        offcentre.train(df, [name], "kmeans", str(tmp_path))
    with pytest.raises(error, match=name):
        offcentre.detect(
            df, ClusterModel(ColumnFeatures([name]), [[0.0]]), str(tmp_path)
        )


def test_input_columns_colliding_with_output_columns_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Distance"):
        offcentre.detect(
            create_local_dataframe(spark, [], "x int, y int, Distance int"),
            TWO_CENTRE_MODEL,
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="Cluster_No"):
        offcentre.train(
            create_local_dataframe(spark, [], "x int, Cluster_No int"),
            ["x"],
            "kmeans",
            str(tmp_path),
        )


def test_training_fails_and_reports_scores_if_none_is_positive(spark, tmp_path):
    df = create_local_dataframe(spark, [(0.1, 0.7)] * 9, "x double, y double")
    with pytest.raises(ValueError, match="3: None, 4: None"):
        offcentre.train(df, ["x", "y"], "kmeans", str(tmp_path))


def test_radius_rule_edge_cases(spark, tmp_path, any_limits):
    cases = {
        (0.0, 0.0): (0, False),
        (2.0, 0.0): (0, False),
        (2.0, 3e-8): (0, True),
        (5.0, 0.0): (0, True),
        (10.0, 1.5): (1, False),
        (13.0, 4.0): (1, True),
        (10.0, -math.inf): (0, True),
        (1e200, 0.0): (0, True),
    }
    df = create_local_dataframe(
        spark,
        [*cases, (13.0, 4.0), (None, 1.0), (math.nan, math.inf)],
        "x double, y double",
    )
    detection = offcentre.detect(df, TWO_CENTRE_MODEL, str(tmp_path))
    assert {
        row[:2]: (row.cluster_no, row.is_anomaly)
        for row in detection.verdicts.collect()
    } == cases
    assert detection.anomalies.count() == detection.n_anomalies == 6
    assert detection.n_set_aside == {"missing_feature": 2}


@pytest.mark.parametrize(
    ("n_sigmas", "flagged"), [(1, [9]), (1.9, [9]), (2, []), (0, [7, 9])]
)
def test_sigma_rule_uses_exclusive_threshold_and_population_stddev(
    spark, tmp_path, n_sigmas, flagged
):
    df = create_local_dataframe(
        spark,
        [(0.0, y) for y in (2.0, 4, 4, 4, 5, 5, 7, 9, math.inf)],
        "x double, y double",
    )
    detection = offcentre.detect(
        df.coalesce(1), TWO_CENTRE_MODEL, str(tmp_path), rule=SigmaRule(n_sigmas)
    )
    assert sorted(row.distance for row in detection.anomalies.collect()) == flagged
    assert detection.n_set_aside == {"infinite_feature": 1}


def test_sigma_rule_flags_nothing_if_all_distances_are_equal(spark, tmp_path):
    df = create_local_dataframe(spark, [(0.0, 0.1)] * 1000, "x double, y double")
    assert (
        offcentre.detect(
            df, TWO_CENTRE_MODEL, str(tmp_path), rule=SigmaRule(0)
        ).n_anomalies
        == 0
    )


def test_strict_detection_fails_on_missing_features_only(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(math.inf, 0.0), (math.nan, 0.0)], "x double, y double"
    )
    assert (
        offcentre.detect(
            df.limit(1), TWO_CENTRE_MODEL, f"{tmp_path}/first", strict=True
        ).n_anomalies
        == 1
    )
    with pytest.raises(ValueError, match="missing_feature"):
        offcentre.detect(df, TWO_CENTRE_MODEL, f"{tmp_path}/second", strict=True)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    df = create_local_dataframe(spark, [(50.0, 0.0)], "x double, y double")
    first_result = offcentre.detect(df, TWO_CENTRE_MODEL, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        offcentre.detect(df, TWO_CENTRE_MODEL, str(tmp_path))
    assert first_result.anomalies.count() == 1


def test_missing_or_incomplete_saved_models_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no saved model"):
        Detector.load(spark, str(tmp_path))
    Detector(TWO_CENTRE_MODEL).save(spark, f"{tmp_path}/whole")
    model_json = (tmp_path / "whole/model.json").read_text()
    # Deliberately corrupted variants of the saved model file.
    corrupt_variants = [
        model_json[:60],
        model_json.replace('"centres"', '"other"'),
        model_json.replace('"x",', ""),
        model_json.replace('"KMeans"', '"BisectingKMeans"'),
        model_json.replace('"coded_columns": []', '"coded_columns": ["kind"]'),
    ]
    for i, content in enumerate(corrupt_variants):
        (tmp_path / str(i)).mkdir()
        (tmp_path / f"{i}/model.json").write_text(content)
        with pytest.raises(ValueError, match="incomplete"):
            Detector.load(spark, f"{tmp_path}/{i}")
