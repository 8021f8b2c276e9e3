"""End-to-end tests for train-and-score jobs: all outputs must be consistent with the fitted centres."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from offcentre import Detector
from offcentre.plans import end_to_end, sql_fragments
from tests import brute_force as brute
from tests.brute_force import FEATURES
from tests.comparing import assert_same_rows, run_sql


def query_records(data_dir: str, table_name: str, predicate: str) -> list[tuple]:
    source = sql_fragments.csv_records(table_name)
    return run_sql(
        data_dir,
        f"SELECT id, {sql_fragments.FEATURES} FROM {source} WHERE species NOT NULL AND {predicate}",
    )


def to_feature_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array([row[1:] for row in rows])


@pytest.mark.parametrize(
    "job", [end_to_end.train_and_detect, end_to_end.train_and_detect_kmeans]
)
def test_train_and_detect(spark, data_dir, tmp_path, job):
    result = job(spark, data_dir, output_dir=str(tmp_path)).collect()
    centres = Detector.load(spark, f"{tmp_path}/training/model").model.centres
    labelled = pd.read_parquet(tmp_path / "training/clusters")
    silhouette = brute.silhouettes(
        labelled.filter(like="Cm").to_numpy(), labelled.cluster_no
    ).mean()
    training_points = to_feature_matrix(
        query_records(data_dir, "train_lines", sql_fragments.FINITE)
    )
    assert len(labelled) == len(training_points)
    assert "Species_index" in labelled and "Species" not in labelled
    assert brute.relative_cost_reduction(training_points, centres) < 0.01
    scores = pd.read_parquet(tmp_path / "training/scores").set_index("k").silhouette
    assert list(scores.index) == list(range(3, 11))
    assert (scores.idxmax(), scores.max()) == approx((len(centres), silhouette))

    scoring_records = query_records(data_dir, "score_lines", sql_fragments.COMPLETE)
    labels, sq_dists = brute.nearest(to_feature_matrix(scoring_records), centres)
    expected = [
        (
            *record,
            len(centres),
            silhouette,
            centres[label].tolist(),
            sq_dist,
            sq_dist > 4,
        )
        for record, label, sq_dist in zip(
            scoring_records, labels, sq_dists.tolist(), strict=True
        )
    ]
    assert_same_rows(result, expected)
    assert (
        spark.read.text(f"{tmp_path}/detection/report").count()
        == (sq_dists > 4).sum()
        > 0
    )


@pytest.mark.parametrize(
    "job", [end_to_end.train_and_detect, end_to_end.train_and_detect_kmeans]
)
def test_finds_five_clusters_in_training_files(spark, tiny_dir, job):
    ((k, silhouette),) = (
        job(spark, tiny_dir).select("k", "silhouette").distinct().collect()
    )
    assert k == 5
    assert silhouette > 0.85


def test_train_and_detect_sigma(spark, data_dir, tmp_path):
    result = end_to_end.train_and_detect_sigma(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    centres = Detector.load(spark, f"{tmp_path}/training/model").model.centres
    scoring_records = query_records(data_dir, "score_lines", sql_fragments.FINITE)
    labels, sq_dists = brute.nearest(to_feature_matrix(scoring_records), centres)
    distances = np.sqrt(sq_dists)
    threshold = float(distances.mean() + 2 * distances.std())
    expected = [
        (
            *record,
            len(centres),
            centres[label].tolist(),
            distance,
            threshold,
            distance > threshold,
        )
        for record, label, distance in zip(
            scoring_records, labels, distances.tolist(), strict=True
        )
    ]
    assert_same_rows(result, expected)
    anomalies = pd.read_parquet(tmp_path / "detection/findings/finding=anomaly")
    assert sorted(anomalies.distance) == approx(
        sorted(distances[distances > threshold])
    )


def test_detect_with_fitted_model(spark, odd_dir, tmp_path):
    result = end_to_end.detect_with_fitted_model(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    readings = run_sql(
        odd_dir,
        f"SELECT reading_id, {sql_fragments.FEATURES} FROM {sql_fragments.COMPLETE_READINGS}",
    )
    for algorithm, k, max_cost_reduction in [
        ("KMeans", 5, 0.01),
        ("BisectingKMeans", 6, 0.1),
    ]:
        algorithm_rows = [row for row in result if row.algorithm_name == algorithm]
        centres, output_dir = algorithm_rows[0].centres, tmp_path / f"{algorithm}Model"
        sq_dists = zip(
            readings,
            brute.nearest(to_feature_matrix(readings), centres)[1].tolist(),
            strict=True,
        )
        assert_same_rows(
            algorithm_rows,
            [
                (algorithm, row[0], sq_dist, centres)
                for row, sq_dist in sq_dists
                if sq_dist > 4
            ],
        )
        assert len(centres) == k
        assert (
            brute.relative_cost_reduction(
                brute.read_points(odd_dir, "specimens"), centres
            )
            <= max_cost_reduction
        )
        assert spark.read.text(f"{output_dir}/report").where(
            f"value LIKE '% for {algorithm}: %'"
        ).count() == len(algorithm_rows)
        assert set(
            pd.read_parquet(output_dir / "findings/finding=set_aside").problem
        ) == {"missing_feature"}


def assert_cluster_counts_match(
    result, specimens: np.ndarray, readings: np.ndarray, k: int
) -> np.ndarray:
    """Validate the centres and per-cluster counts, and return a boolean mask of anomalous readings."""
    rows = sorted(result.collect())
    centres = [row.centre for row in rows]
    labels, sq_dists = brute.nearest(readings, centres)
    assert [row.cluster_no for row in rows] == list(range(k))
    assert [row.n_train for row in rows] == np.bincount(
        brute.nearest(specimens, centres)[0]
    ).tolist()
    assert [row.n_scored for row in rows] == np.bincount(labels, minlength=k).tolist()
    assert [row.n_anomalies for row in rows] == np.bincount(
        labels[sq_dists > 4], minlength=k
    ).tolist()
    assert brute.relative_cost_reduction(specimens, centres) < 1e-3
    return sq_dists > 4


def read_anomaly_features(output_dir) -> np.ndarray:
    return pd.read_parquet(output_dir / "findings/finding=anomaly")[FEATURES].to_numpy()


def test_train_save_and_score(spark, data_dir, tmp_path):
    specimens = brute.read_points(data_dir, "specimens")
    readings = brute.read_points(data_dir, "readings")
    result = end_to_end.train_save_and_score(spark, data_dir, output_dir=str(tmp_path))
    anomaly_mask = assert_cluster_counts_match(result, specimens, readings, k=5)
    assert_same_rows(read_anomaly_features(tmp_path), readings[anomaly_mask])


def test_scaled_train_and_detect(spark, data_dir, tmp_path):
    specimens = brute.read_points(data_dir, "specimens")
    readings = brute.read_points(data_dir, "readings")
    mean = specimens.mean(axis=0)
    std = specimens.std(axis=0)
    result = end_to_end.scaled_train_and_detect(
        spark, data_dir, output_dir=str(tmp_path)
    )
    anomaly_mask = assert_cluster_counts_match(
        result, (specimens - mean) / std, (readings - mean) / std, k=5
    )
    assert_same_rows(read_anomaly_features(tmp_path), readings[anomaly_mask])
    assert Detector.load(
        spark, f"{tmp_path}/model"
    ).model.features.deviations == approx(std)


def test_category_feature_detect(spark, data_dir, any_limits):
    codes = brute.frequency_codes(
        pd.read_parquet(f"{data_dir}/specimens.parquet").species
    )

    def read_encoded_features(table_name: str) -> np.ndarray:
        pdf = brute.measured(data_dir, table_name).dropna(subset="species")
        return np.column_stack(
            [pdf[FEATURES], [codes.get(name, len(codes)) for name in pdf.species]]
        )

    result = end_to_end.category_feature_detect(spark, data_dir)
    assert_cluster_counts_match(
        result,
        read_encoded_features("specimens"),
        read_encoded_features("readings"),
        k=8,
    )
