"""Check approximate jobs, and jobs with multiple valid results, against exact computations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from offcentre.plans import detection, evaluation, preparation, triage, tuning
from tests import brute_force as brute
from tests.brute_force import FEATURES


def score_table(data_dir: str, table: str) -> pd.DataFrame:
    pdf = brute.measured(data_dir, table)
    labels, sq_dists = brute.nearest(
        pdf[FEATURES].to_numpy(), brute.read_saved_centres(data_dir, "kmeans_5")
    )
    return pdf.assign(cluster_no=labels, sq_dist=sq_dists, exact=np.sqrt(sq_dists))


def get_distinct_anomalies(data_dir: str) -> pd.DataFrame:
    return (
        score_table(data_dir, "readings")
        .drop_duplicates("reading_id")
        .query("sq_dist > 4")
        .sort_values("reading_id")
    )


def test_approx_category_counts(spark, data_dir):
    rows = preparation.approx_category_counts(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        values = pd.read_parquet(f"{data_dir}/{row.source_table}.parquet")[
            row.column_name
        ]
        assert row.n_values == values.count()
        assert row.approx_distinct == approx(values.nunique(), rel=0.03)


def test_all_null_column_has_no_categories(spark, unusable_dir):
    counts_df = preparation.approx_category_counts(spark, unusable_dir).where(
        "column_name = 'species'"
    )
    assert [(row.n_values, row.approx_distinct) for row in counts_df.collect()] == [
        (0, 0),
        (0, 0),
    ]


def test_approx_distance_quantiles(spark, data_dir):
    readings = score_table(data_dir, "readings")
    rows = tuning.approx_distance_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, per_mille) for i in range(5) for per_mille in (500, 900, 950, 990)
    ]
    for row in rows:
        distances = readings.exact[readings.cluster_no == row.cluster_no]
        quantile = row.per_mille / 1000
        assert row.n_rows == len(distances)
        assert (distances < row.distance).sum() <= (quantile + 0.001) * row.n_rows + 1
        assert (distances <= row.distance).sum() >= (quantile - 0.001) * row.n_rows - 1


def test_approx_top_share_anomalies(spark, data_dir):
    readings = (
        score_table(data_dir, "readings")
        .drop_duplicates("reading_id")
        .sort_values("reading_id")
    )
    result = (
        detection.approx_top_share_anomalies(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    (threshold,) = set(result.threshold)
    assert result.distance.tolist() == readings.exact.tolist()
    assert (result.is_anomaly == (result.distance > threshold)).all()
    assert result.is_anomaly.sum() <= 0.011 * len(result) + 1
    assert (result.distance >= threshold).sum() >= 0.009 * len(result) - 1


def test_approx_plain_silhouette(spark, data_dir):
    specimens = score_table(data_dir, "specimens")
    specimens["score"] = brute.silhouettes(
        specimens[FEATURES].to_numpy(), specimens.cluster_no, squared=False
    )
    exact_scores = specimens.groupby("cluster_no").score
    result = evaluation.approx_plain_silhouette(spark, data_dir).toPandas()
    assert result.n_rows.tolist() == exact_scores.size().tolist()
    assert result.silhouette.tolist() == approx(exact_scores.mean().tolist(), abs=0.005)


def test_silhouette_with_high_cardinality_label(spark, tiny_dir, any_limits):
    specimens = brute.measured(tiny_dir, "specimens").dropna(subset="lot_code")
    expected = brute.silhouettes(
        specimens[FEATURES].to_numpy(), specimens.lot_code
    ).mean()
    result = evaluation.silhouette(spark, tiny_dir, label="lot_code").first()
    assert result == approx((len(specimens), specimens.lot_code.nunique(), expected))


def test_anomaly_nearest_specimen(spark, data_dir, any_limits):
    specimens = brute.measured(data_dir, "specimens").set_index("specimen_id")[FEATURES]
    anomalies = get_distinct_anomalies(data_dir)
    points = anomalies[FEATURES].to_numpy()
    result = (
        triage.anomaly_nearest_specimen(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    min_sq_dists = brute.nearest(points, specimens)[1]
    assert result.reading_id.tolist() == anomalies.reading_id.tolist()
    assert result.specimen_sq_dist.tolist() == approx(min_sq_dists, rel=1e-12)
    assert ((specimens.loc[result.specimen_id].to_numpy() - points) ** 2).sum(
        axis=1
    ) == approx(min_sq_dists, rel=1e-12)


def test_cluster_the_anomalies(spark, data_dir):
    anomalies = get_distinct_anomalies(data_dir)
    points = anomalies[FEATURES].to_numpy()
    rows = sorted(triage.cluster_the_anomalies(spark, data_dir).collect())
    centres = [
        centre
        for _, centre in sorted({(row.group_no, tuple(row.centre)) for row in rows})
    ]
    labels, sq_dists = brute.nearest(points, centres)
    assert len(centres) == 10
    assert [row.reading_id for row in rows] == anomalies.reading_id.tolist()
    assert [row.group_no for row in rows] == labels.tolist()
    assert [row.group_sq_dist for row in rows] == approx(sq_dists)
    assert brute.relative_cost_reduction(points, centres) < 1e-3


@pytest.mark.parametrize(
    "job",
    [
        tuning.approx_distance_quantiles,
        detection.approx_top_share_anomalies,
        evaluation.approx_plain_silhouette,
        triage.anomaly_nearest_specimen,
        triage.cluster_the_anomalies,
    ],
)
def test_result_is_empty_without_valid_rows(spark, unusable_dir, job):
    assert job(spark, unusable_dir).collect() == []
