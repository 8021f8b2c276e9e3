"""Tests for encoding, lookup joins, medians, anomaly runs and nearest neighbours on small DataFrames."""

import itertools
import math
import statistics

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from offcentre import ClusterModel, ColumnFeatures
from offcentre.operators.csv_checks import infer_types
from offcentre.operators.encoding import encode_text
from offcentre.operators.joins import (
    lookup_join,
    bloom_prefilter,
    materialise_and_measure,
)
from offcentre.operators.medians import exact_medians
from offcentre.operators.neighbours import find_nearest_targets
from offcentre.operators.per_group import refit_per_group
from offcentre.operators.runs import find_anomaly_runs
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.tables import read_table
from tests.comparing import assert_same_rows


def test_category_frequencies_exclude_rows_with_nulls_in_earlier_columns(spark):
    records = [
        ("x", 1, "p"),
        ("y", 2, "q"),
        ("x", 3, "q"),
        (None, 4, "p"),
        (None, 5, "p"),
        ("y", 6, None),
    ]
    encoded_df = encode_text(
        create_local_dataframe(
            spark, [*records, ("z", 7, "r")], "a string, id int, b string"
        )
    )
    assert encoded_df.columns == ["id", "a_index", "b_index"]
    assert sorted(encoded_df.collect()) == [(1, 0, 1), (2, 1, 0), (3, 0, 0), (7, 2, 2)]


def test_all_null_string_column_drops_all_rows_unless_excluded(spark):
    df = create_local_dataframe(spark, [("x", None)], "a string, b string")
    assert encode_text(df).collect() == []
    assert encode_text(df, ["a"]).collect() == [(None, 0)]


def test_encoding_is_noop_without_string_columns(spark):
    assert encode_text(
        create_local_dataframe(spark, [(1, None)], "a int, b double")
    ).collect() == [(1, None)]


def test_encoding_matches_chained_mllib_string_indexers(spark, tiny_dir):
    specimens_df = expected_df = read_table(spark, tiny_dir, "specimens")
    for name in ("species", "habitat", "lot_code"):
        indexer = StringIndexer(
            inputCol=name, outputCol=f"{name}_index", handleInvalid="skip"
        )
        expected_df = indexer.fit(expected_df).transform(expected_df).drop(name)
    assert_same_rows(encode_text(specimens_df).collect(), expected_df.collect())


def test_lookup_join_preserves_rows_with_skewed_null_and_unmatched_keys(
    spark, any_limits
):
    keys = [1] * 300 + [None] * 200 + [-1] * 100 + list(range(50))
    lookup = materialise_and_measure(
        create_local_dataframe(
            spark, [(key, key * key) for key in range(40)], "key int, square int"
        )
    )
    joined_df = lookup_join(
        create_local_dataframe(spark, [(key,) for key in keys], "key int"),
        lookup,
        ["key"],
    )
    assert_same_rows(
        joined_df.collect(),
        [(key, key * key if key in range(40) else None) for key in keys],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(20_000), spark.range(0, 20_000, 20), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20))
    assert len(retained_ids) < 1010


def test_each_group_is_trained_once_regardless_of_execution_path(spark, tight_limits):
    sizes = {
        "small": 5,
        "fits a task": 100,
        "turn 1": 200,
        "turn 1 too": 300,
        "turn 2": 400,
        None: 50,
    }
    records = [(name, float(x)) for name, size in sizes.items() for x in range(size)]
    df = create_local_dataframe(spark, records, "name string, x double")
    refits_df = refit_per_group(
        df, "name", ClusterModel(ColumnFeatures(["x"]), [[-1.0]])
    )
    assert_same_rows(
        refits_df.collect(),
        [(name, 0, [(size - 1) / 2], size, 2) for name, size in sizes.items() if name],
    )


def test_medians_are_exact(spark, any_limits):
    rng = np.random.default_rng(0)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "odd": rng.normal(size=1001).tolist(),
        "even": rng.normal(size=1000).tolist(),
        "equal": [0.1] * 500,
        "split": [0.0] * 250 + [1.0] * 250,
        "narrow": [-1e308, 1e308, 1e100, 1e10, *(1 + 1e-12 * rng.random(500)).tolist()],
        "infinite": [math.inf] * 10 + [-math.inf] * 3 + rng.random(200).tolist(),
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_medians(
        create_local_dataframe(spark, records, "name string, x double"),
        ["name"],
        "x",
        "median",
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("share", [0.5, 0.99, 1.0])
def test_anomaly_runs_are_merged_across_slices(spark, any_limits, share):
    rng = np.random.default_rng(0)
    groups = rng.choice([1, 1, 1, 2, 2, *range(3, 30)], size=1000).tolist()
    events = [
        (group, key // 7, key, 9.0 + key if rng.random() < share else 4.0)
        for key, group in enumerate(groups)
    ]
    expected = []
    for (group, is_anomaly), run in itertools.groupby(
        sorted(events), key=lambda event: (event[0], event[3] > 4)
    ):
        _, times, keys, sq_dists = zip(*run, strict=True)
        if is_anomaly:
            expected.append(
                (group, keys[0], times[0], times[-1], len(keys), max(sq_dists))
            )
    df = create_local_dataframe(
        spark, events + events[::3], "gauge int, time int, id int, sq_dist double"
    )
    assert_same_rows(
        find_anomaly_runs(df, "gauge", "time", "id", radius=2).collect(), expected
    )


@pytest.mark.parametrize(
    ("targets", "answer"), [([], (None, None)), ([(8, 4.0), (7, 4.0)], (7, 9.0))]
)
def test_nearest_target_with_empty_or_duplicate_targets(spark, targets, answer):
    queries_df = create_local_dataframe(
        spark, [(1, 1.0), (1, 1.0)], "query int, x double"
    )
    targets_df = create_local_dataframe(spark, targets, "target int, x double")
    assert find_nearest_targets(
        queries_df, "query", targets_df, "target", ColumnFeatures(["x"])
    ).collect() == [(1, *answer)]


def test_infers_first_type_that_fits_all_column_values(spark):
    columns = [
        ("2147483647", "-2147483648", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9223372036854775808", "decimal"),
        ("1", "1" * 39, "double"),
        ('"1e3"', "-Inf", "double"),
        ("1.5", "NA", "string"),
        ("2024-02-29", "", "date"),
        ("2024-02-29", "2024-03-10 02:30:00", "timestamp"),
        ("2023-02-29", "", "string"),
        ("TRUE", "false", "boolean"),
        ("true", "1", "string"),
        ('""', "", "string"),
    ]
    first_row, second_row, expected_types = zip(*columns, strict=True)
    csv_lines = [",".join(fields) for fields in ("abcdefghijkl", first_row, second_row)]
    lines_df = create_local_dataframe(
        spark, enumerate(csv_lines, start=1), "line_no int, line_text string"
    )
    assert (
        tuple(row.inferred_type for row in sorted(infer_types(lines_df).collect()))
        == expected_types
    )
