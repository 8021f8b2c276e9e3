"""Boundary-condition tests for jobs, using small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pandas as pd
from pytest import approx

from offcentre.plans import detection, evaluation, labelling, loading, tuning
from tests.comparing import assert_same_rows
from tests.hand_tables import (
    AWAY,
    ORIGIN,
    make_csv_lines,
    make_measurement_row,
    write_tables,
)


def test_trailing_threshold_uses_exactly_seven_preceding_days(spark, tmp_path):
    # Ten distances with mean 2 and standard deviation 1 give a threshold of 4 from 2 to 8 May. Site 2 has only nine.
    baseline = [(1, datetime(2024, 5, 1, 23, 59, 59), x) for x in [1.0, 3.0] * 5]
    insufficient_history = [(2, datetime(2024, 5, 1), 1.0)] * 9 + [
        (2, datetime(2024, 5, 2), 40.0)
    ]
    candidates = [
        (1, datetime(2024, 5, 8), 4.0),
        (1, datetime(2024, 5, 8, 23, 59), 4.5),
        (1, datetime(2024, 5, 9), 40.0),
    ]
    rows = enumerate([*candidates, *baseline, *insufficient_history])
    readings = [
        make_measurement_row(x, reading_id=i, site_id=site_id, measured_at=ts)
        for i, (site_id, ts, x) in rows
    ]
    result = detection.trailing_sigma_anomalies(
        spark, write_tables(spark, tmp_path, readings=readings)
    )
    assert_same_rows(result.collect(), [(1, 1, date(2024, 5, 8), 10, 4.5, 4.0)])


def test_site_model_valid_from_is_inclusive_and_higher_version_breaks_ties(
    spark, tmp_path
):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    end_of_may = datetime(2024, 5, 31, 23, 59, 59, 999_999)
    versions = [
        (9, may, None, [ORIGIN]),
        (3, june, 1.0, [ORIGIN]),
        (4, june, 3.0, [AWAY, ORIGIN]),
    ]
    site_models = [
        {
            "version_id": version_id,
            "site_id": 1,
            "valid_from": valid_from,
            "radius": radius,
            "centres": centres,
        }
        for version_id, valid_from, radius, centres in versions
    ]
    rows = [
        (1, may, 2.0),
        (2, end_of_may, 2.5),
        (3, june, 3.0),
        (3, june, 3.0),
        (4, june, 3.5),
    ]
    readings = [
        make_measurement_row(x, reading_id=reading_id, site_id=1, measured_at=ts)
        for reading_id, ts, x in rows
    ]
    input_dir = write_tables(
        spark, tmp_path, readings=readings, site_models=site_models
    )
    expected = [
        (1, 9, 0, 4.0, False),
        (2, 9, 0, 6.25, True),
        (3, 4, 1, 9.0, False),
        (4, 4, 1, 12.25, True),
    ]
    assert_same_rows(detection.site_model_scoring(spark, input_dir).collect(), expected)


def test_learns_smallest_optimal_radius_from_latest_non_null_reviews(spark, tmp_path):
    early = datetime(2024, 5, 1)
    late = datetime(2024, 5, 2)
    readings = [
        make_measurement_row(x, reading_id=reading_id)
        for reading_id, x in [(1, 1.0), (2, 3.0), (2, 3.0), (3, 101.0), (4, 9.0)]
    ]
    review_labels = [
        (1, late, False),
        (1, early, True),
        (2, early, False),
        (2, early, True),
        (2, late, None),
    ]
    review_labels += [(3, early, False), (77, early, True)]
    reviews = [
        {
            "review_id": review_id,
            "reading_id": reading_id,
            "reviewed_at": ts,
            "is_odd": is_anomaly,
        }
        for review_id, (reading_id, ts, is_anomaly) in enumerate(review_labels)
    ]
    result = tuning.learn_radius_from_reviews(
        spark, write_tables(spark, tmp_path, readings=readings, reviews=reviews)
    )
    assert_same_rows(
        result.collect(), [(0, 1.0, 2, 1, 0, 0, 1.0), (1, 0.25, 1, 0, 1, 0, 0.0)]
    )


def test_agreement_metrics_on_two_by_two_contingency_table(spark, tmp_path):
    # Cluster 0 contains a, a, b and cluster 1 contains b: one agreeing pair is exactly the number expected by chance.
    rows = enumerate(
        [(0.0, "a"), (1.0, "a"), (50.0, "b"), (99.0, "b"), (0.0, None), (math.nan, "a")]
    )
    specimens = [
        make_measurement_row(x, specimen_id=i, species=species)
        for i, (x, species) in rows
    ]
    result = evaluation.cluster_species_agreement(
        spark, write_tables(spark, tmp_path, specimens=specimens)
    )
    for row in result.collect():
        assert (row.n_rows, row.purity, row.adjusted_rand) == approx((4, 0.75, 0.0))


def test_invalid_outlines_are_quarantined_even_without_centres(spark, tmp_path):
    outlines = [
        {"outline_id": i, "radii": radii}
        for i, radii in enumerate([[1.0] * 48, [1.0], None])
    ]
    input_dir = write_tables(spark, tmp_path, petal_outlines=outlines)
    assert (
        detection.outline_anomalies(
            spark, input_dir, output_dir=f"{input_dir}/output"
        ).collect()
        == []
    )
    quarantined = pd.read_parquet(tmp_path / "output/findings/finding=set_aside")
    assert dict(zip(quarantined.outline_id, quarantined.problem, strict=True)) == {
        1: "wrong_length",
        2: "missing_feature",
    }


def test_imputes_missing_values_from_nearest_centre_by_observed_features(
    spark, tmp_path
):
    rows = [
        (99.0, None, math.nan, -1.0),
        (math.nan, 2.0),
        (None, 3.0),
        (math.inf, None),
        (None, math.nan, None, None),
    ]
    readings = [
        make_measurement_row(*values, reading_id=i) for i, values in enumerate(rows)
    ] * 2
    result = labelling.fill_missing_features(
        spark, write_tables(spark, tmp_path, readings=readings)
    )
    expected = [
        (0, 99.0, 0.0, 0.0, -1.0, 2, 1, 2.0, False),
        (1, 0.0, 2.0, 0.0, 0.0, 1, 0, 4.0, False),
        (2, 0.0, 3.0, 0.0, 0.0, 1, 0, 9.0, True),
    ]
    assert_same_rows(result.collect(), expected)


def test_preview_sorts_nan_after_numbers_and_nulls_last(spark, tmp_path):
    records = [
        ",0,0,0,0,a",
        "1,,0,0,0,a",
        "1,NaN,0,0,0,b",
        "1,Inf,0,0,0,a",
        "1,Inf,0,0,0,a",
        "0,0,0,0,0,",
    ]
    result = loading.preview_encoded(
        spark, write_tables(spark, tmp_path, train_lines=make_csv_lines(records))
    ).collect()
    expected = [
        (1, math.inf, 0.0),
        (1, math.inf, 0.0),
        (1, math.nan, 1.0),
        (1, None, 0.0),
        (None, 0.0, 0.0),
    ]
    assert_same_rows(
        [(*row[:3], row[-1]) for row in result],
        [(i, *row) for i, row in enumerate(expected, 1)],
    )
