"""Metrics for tuning the anomaly radius or sigma multiplier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from offcentre.functions import aggregates
from offcentre.operators.ranking import top_n_per_group
from offcentre.operators.scoring import exceeds_radius
from offcentre.operators.thresholds import QUANTILE_ACCURACY


def count_flagged(scored: DataFrame, settings: Sequence[float]) -> DataFrame:
    """Count the rows that each setting would flag, both as a radius and as a sigma multiplier, in two scans."""
    ((mean, stddev),) = scored.agg(
        aggregates.mean("distance"), aggregates.deviation("distance")
    ).collect()
    rules = [("radius", setting, setting) for setting in settings]
    if mean is not None:
        rules += [("sigma", setting, mean + setting * stddev) for setting in settings]
    rule_counts = [
        struct(
            lit(rule_name).alias("rule_name"),
            lit(float(setting)).alias("setting"),
            lit(float(threshold)).alias("threshold"),
            count_if(col("distance") > threshold).alias("n_flagged"),
        )
        for rule_name, setting, threshold in rules
    ]
    return (
        scored.agg(count("*").alias("n_rows"), array(*rule_counts).alias("outcomes"))
        .filter(col("n_rows") > 0)
        .select("n_rows", inline("outcomes"))
        .withColumn("flagged_share", col("n_flagged") / col("n_rows"))
        .drop("n_rows")
    )


def distance_quantiles(
    scored: DataFrame,
    group_cols: Sequence[str],
    per_milles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate ``distance`` quantiles per group using a mergeable sketch with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "distance", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    quantile_map = map_from_arrays(lit(list(per_milles)), col("estimates"))
    return (
        scored.groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), quantiles.alias("estimates"))
        .select(
            *group_cols, "n_rows", explode(quantile_map).alias("per_mille", "distance")
        )
        .select(*group_cols, "per_mille", "n_rows", "distance")
    )


def select_best_radii(
    labelled: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    radii: Sequence[float],
) -> DataFrame:
    """Select the radius with the highest F1 score against the boolean ``label_col`` for each group.

    Ties go to the smallest radius. Rows are pre-aggregated by the number of radii they exceed, so only
    the counts are exploded across the candidate radii.
    """
    radii = sorted(map(float, radii))
    n_exceeded = coalesce(
        *(when(~exceeds_radius(radius), i) for i, radius in enumerate(radii)),
        lit(len(radii))
    )
    candidate_counts = (
        labelled.groupBy(*group_cols, label_col, n_exceeded.alias("n_exceeded"))
        .count()
        .select("*", posexplode(lit(radii)).alias("position", "radius"))
    )
    metrics = _compute_confusion_counts(
        candidate_counts,
        [*group_cols, "radius"],
        col("position") < col("n_exceeded"),
        label_col,
        col("count"),
    )
    return top_n_per_group(metrics, group_cols, [desc("f1"), asc("radius")], 1).drop(
        "rank_no"
    )


def evaluate_radius(
    labelled: DataFrame, group_cols: Sequence[str], label_col: str, radius: float
) -> DataFrame:
    """Return per-group confusion counts, F1, precision and recall for ``radius`` against the boolean ``label_col``."""
    metrics = _compute_confusion_counts(
        labelled, group_cols, exceeds_radius(radius), label_col, lit(1)
    )
    return metrics.selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )


def _compute_confusion_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    is_flagged: Column,
    label_col: str,
    weight: Column,
) -> DataFrame:
    """Count true positives, false positives and false negatives. F1 is 0 if all three counts are zero."""

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    counts = rows.groupBy(*group_cols).agg(
        F.sum(weight).alias("n_labelled"),
        weighted_count_if(is_flagged & col(label_col)).alias("tp"),
        weighted_count_if(is_flagged & ~col(label_col)).alias("fp"),
        weighted_count_if(~is_flagged & col(label_col)).alias("fn"),
    )
    return counts.withColumn(
        "f1", expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")
    )
