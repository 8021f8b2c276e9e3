"""Tests for the side outputs that jobs write in addition to the returned DataFrame."""

import datetime

import pandas as pd
import pytest

from offcentre.plans import (
    detection,
    evaluation,
    labelling,
    loading,
    loading_sql,
    preparation,
)
from offcentre.sources.tables import EXPORT_SCHEMA, read_table
from tests.comparing import assert_matches_sql, assert_same_rows


def test_explicit_and_inferred_schemas_give_same_rows(spark, odd_dir):
    assert_matches_sql(
        loading.csv_scan(spark, odd_dir, schema=EXPORT_SCHEMA),
        odd_dir,
        loading_sql.CSV_SCAN_SQL,
    )


def test_validation_writes_typed_records_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    loading.csv_validate(spark, odd_dir, output_dir=str(tmp_path))
    record = spark.read.parquet(f"{tmp_path}/records").where("Id = 1").first()
    assert record[6:] == (
        "A",
        1,
        True,
        datetime.date(2024, 1, 1),
        datetime.datetime(2024, 1, 2),
        "1",
        None,
        None,
    )
    bad_record = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .where("file_name = 'odd.csv' AND line_no = 3")
        .first()
    )
    assert (bad_record.status, bad_record.bad_column) == (
        "not_a_number",
        "PetalLengthCm",
    )
    assert bad_record.line_text.startswith("2,NaN,Inf,4.4 cm,")


def test_valid_rows_are_written_unchanged(spark, odd_dir, tmp_path):
    preparation.skip_invalid_categories(spark, odd_dir, output_dir=str(tmp_path))
    expected_df = read_table(spark, odd_dir, "specimens").dropna(
        subset=["species", "habitat", "lot_code"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept").collect(), expected_df.collect()
    )


def test_report_has_one_line_per_message(spark, odd_dir, tmp_path):
    messages_df = detection.anomaly_report(
        spark, odd_dir, output_dir=str(tmp_path)
    ).select("message")
    assert_same_rows(
        spark.read.text(f"{tmp_path}/report").collect(), messages_df.collect()
    )


def test_agreement_writes_contingency_counts(spark, odd_dir, tmp_path):
    metrics_df = evaluation.cluster_species_agreement(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    totals = pd.read_parquet(tmp_path / "counts").groupby("model_name").n_rows.sum()
    assert totals.to_dict() == dict(metrics_df.select("model_name", "n_rows").collect())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (labelling.nearest_center, "readings"),
        (preparation.assemble_features, "specimens"),
    ],
)
def test_every_row_is_either_returned_or_quarantined(
    spark, odd_dir, tmp_path, job, table
):
    n_returned = job(spark, odd_dir, output_dir=str(tmp_path)).count()
    assert (
        n_returned + len(pd.read_parquet(tmp_path / "set_aside"))
        == read_table(spark, odd_dir, table).count()
    )


def test_invalid_outlines_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    detection.outline_anomalies(spark, odd_dir, output_dir=str(tmp_path))
    quarantined = pd.read_parquet(tmp_path / "findings/finding=set_aside")
    assert set(quarantined.problem) == {
        "wrong_length",
        "missing_feature",
        "infinite_feature",
    }


@pytest.mark.parametrize(
    "job",
    [
        labelling.nearest_center,
        preparation.assemble_features,
        detection.kmeans_anomalies,
        detection.bisecting_anomalies,
        detection.sigma_anomalies,
    ],
)
def test_strict_jobs_fail_on_missing_feature(spark, odd_dir, job):
    with pytest.raises(ValueError, match="missing_feature"):
        job(spark, odd_dir, strict=True)


def test_larger_radius_flags_subset_of_anomalies(spark, tiny_dir):
    narrow, wide = (
        set(detection.kmeans_anomalies(spark, tiny_dir, radius=radius).collect())
        for radius in (1.5, 3)
    )
    assert wide < narrow


def test_unknown_model_name_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="no model called kmeans_99"):
        detection.kmeans_anomalies(spark, tiny_dir, model_name="kmeans_99")
