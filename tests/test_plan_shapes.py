"""Tests for physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import datetime
import re

import numpy as np
import pytest
from pyspark import TaskContext

from offcentre import ClusterModel, ColumnFeatures, RadiusRule, SigmaRule, jobs, limits
from offcentre.operators.points import DEFAULT_GROUP, PointBlocks
from offcentre.operators.scoring import with_cluster, with_nearest_centre
from offcentre.operators.silhouette import mean_silhouette
from offcentre.operators.training import sweep_k
from offcentre.plans import (
    detection,
    evaluation,
    labelling,
    preparation,
    triage,
    tuning,
)
from offcentre.sources.csv_files import read_csv
from offcentre.sources.models import read_saved_model
from offcentre.sources.tables import MEASUREMENTS, read_finite_rows, read_table
from offcentre.streaming.incremental import VerdictTable

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, setting):
    def explain(df, mode="simple") -> str:
        setting("spark.sql.adaptive.enabled", False)
        setting("spark.sql.maxMetadataStringLength", 1000)
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def get_max_method_size(code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.mark.parametrize(
    "job",
    [
        labelling.kmeans_assign,
        labelling.bisecting_assign,
        labelling.center_distances,
        labelling.nearest_center,
    ],
)
def test_scoring_uses_one_column_pruned_scan_without_shuffle_join_or_python(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir))
    assert not re.search("Exchange|Join|Python|species|remark", plan)
    assert plan.count("FileScan") == 1


def test_scoring_preserves_predicate_pushdown_on_other_columns(
    spark, tiny_dir, plan_of
):
    scored_df = with_nearest_centre(
        read_table(spark, tiny_dir, "readings"),
        read_saved_model(spark, tiny_dir, "kmeans_5"),
    )
    assert "EqualTo(site_id,3)" in plan_of(
        scored_df.filter("sq_dist > 4 AND site_id = 3")
    )


@pytest.mark.parametrize(
    "job",
    [
        labelling.tree_vs_nearest,
        evaluation.model_comparison,
        detection.site_model_scoring,
        detection.sigma_anomalies,
    ],
)
def test_generated_code_stays_below_jit_limit(spark, tiny_dir, plan_of, job):
    assert (
        get_max_method_size(plan_of(job(spark, tiny_dir), "codegen"))
        < HUGE_METHOD_LIMIT
    )


def test_largest_inlined_models_stay_below_jit_limit(spark, tiny_dir, plan_of):
    scaled_features = ColumnFeatures(MEASUREMENTS.columns, [1.0] * 4, [2.0] * 4)
    flat_model = ClusterModel(
        scaled_features, np.arange(limits.INLINE_VALUES).reshape(-1, 4)
    )
    tree_model = ClusterModel.of_tree(
        scaled_features, read_saved_model(spark, tiny_dir, "bisecting_10").tree
    )
    readings_df = read_table(spark, tiny_dir, "readings")
    labelled_dfs = (
        with_cluster(readings_df, model).filter("cluster_no > 1")
        for model in (flat_model, tree_model)
    )
    for df in (
        *labelled_dfs,
        with_nearest_centre(readings_df, flat_model)
        .filter("sq_dist > 4")
        .select("reading_id"),
    ):
        code = plan_of(df, "codegen")
        assert "Python" not in code
        assert get_max_method_size(code) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize(
    "job", [evaluation.cluster_exemplars, triage.top_anomalies_per_site]
)
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(job(spark, tiny_dir)))


def test_large_code_table_is_not_broadcast(spark, odd_dir, plan_of, monkeypatch):
    assert "SortMergeJoin" not in plan_of(
        preparation.encode_string_columns(spark, odd_dir)
    )
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 5000)
    assert re.findall(
        r"SortMergeJoin \[(\w+)",
        plan_of(preparation.encode_string_columns(spark, odd_dir)),
    ) == ["lot_code"]


def test_month_filter_is_pushed_down_as_range_predicate(
    spark, tiny_dir, tmp_path, plan_of
):
    table = VerdictTable(
        spark, read_saved_model(spark, tiny_dir, "kmeans_5"), str(tmp_path)
    )
    plan = plan_of(
        table.score_month(
            read_table(spark, tiny_dir, "readings"), datetime.date(2024, 12, 1)
        )
    )
    assert (
        "GreaterThanOrEqual(uploaded_at,2024-12-01T00:00), LessThan(uploaded_at,2025-01-01T00:00)"
        in plan
    )


@pytest.mark.parametrize(
    "job", [tuning.learn_radius_from_reviews, tuning.verdict_scorecard]
)
def test_unreviewed_readings_are_filtered_before_shuffle(spark, tiny_dir, plan_of, job):
    plan_above_scan = plan_of(job(spark, tiny_dir)).partition("readings.parquet")[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )


def test_scorecard_takes_two_passes_per_table_without_caching(
    spark, tiny_dir, monkeypatch
):
    def totals_spy(points, measures):
        measures_per_pass.append(len(measures))
        return original_totals(points, measures)

    measures_per_pass = []
    original_totals = PointBlocks.totals
    monkeypatch.setattr(PointBlocks, "totals", totals_spy)
    monkeypatch.delattr(PointBlocks, "__enter__")
    evaluation.model_scorecard(spark, tiny_dir)
    assert measures_per_pass == [16] * 4


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def test_silhouette_scan_count_does_not_grow_with_label_cardinality(spark, monkeypatch):
    def count_scans(n_labels):
        df, read_counter = with_read_counter(
            spark.range(600).selectExpr("sin(id) AS x", f"id % {n_labels} AS label")
        )
        assert mean_silhouette(df, ["x"], "label").first().n_clusters == n_labels
        return read_counter.value / 600

    monkeypatch.setattr(limits, "HANDED_VALUES", 5)
    assert count_scans(5) == 2
    assert count_scans(6) == count_scans(300) <= 4


@pytest.mark.parametrize("rule", [RadiusRule(), SigmaRule(2)], ids=["radius", "sigma"])
def test_train_and_detect_parses_each_file_once_after_schema_inference(
    spark, tmp_path, monkeypatch, rule
):
    def read_and_count(*args, **kwargs):
        df, read_counter = with_read_counter(read_csv(*args, **kwargs))
        counters.append(read_counter)
        return df

    counters, path = [], tmp_path / "rows.csv"
    path.write_text(
        "x,kind\n" + "".join(f"{i % 3 * 10 + i / 100},a\n" for i in range(30))
    )
    monkeypatch.setattr(jobs, "read_csv", read_and_count)
    _, detection = jobs.train_and_detect(
        spark, str(path), str(path), ["x"], "kmeans", str(tmp_path), rule=rule, ks=[3]
    )
    assert len(detection.verdicts.collect()) == 30
    assert [read_counter.value for read_counter in counters] == [30, 30]


def test_small_partitions_are_coalesced_into_few_tasks(spark):
    n_cores = spark.sparkContext.defaultParallelism
    with PointBlocks.of(
        spark.range(0, 1000, 1, 5 * n_cores), ColumnFeatures(["id"])
    ) as points:
        total, partition_ids = points.totals(
            [
                (DEFAULT_GROUP, np.sum),
                (DEFAULT_GROUP, lambda _: [TaskContext.get().partitionId()]),
            ]
        )
    assert total == sum(range(1000))
    assert len(set(partition_ids)) == 2 * n_cores


def test_sweep_shares_passes_and_unpersists_cache(spark, tiny_dir):
    sc = spark.sparkContext
    n_cached = sc._jsc.getPersistentRDDs().size()
    sc.setJobGroup("sweep", "k from 3 to 10")
    sweep_k(read_finite_rows(spark, tiny_dir, "specimens"), MEASUREMENTS, "kmeans")
    assert len(sc.statusTracker().getJobIdsForGroup("sweep")) <= 24
    assert sc._jsc.getPersistentRDDs().size() <= n_cached
