"""Distance threshold rules for flagging anomalies in rows scored by ``scoring``."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
)

from offcentre.functions import aggregates
from offcentre.operators.joins import lookup_join, materialise_and_measure
from offcentre.operators.medians import exact_medians
from offcentre.operators.scoring import DEFAULT_RADIUS, exceeds_radius
from offcentre.workspace import cached, checkpoint_table

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_SIGMA = 1.4826

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


@dataclass(frozen=True)
class RadiusRule:
    """Flag rows that are further than ``radius`` from every centre.

    Rows with an infinite feature are always flagged, or quarantined if ``allows_infinite`` is false.
    """

    radius: float = DEFAULT_RADIUS
    allows_infinite: bool = True

    def __post_init__(self) -> None:
        if not self.radius >= 0:
            raise ValueError(f"The radius must not be negative: {self.radius}")

    def flag(self, scored: DataFrame, baseline: Column | None = None) -> DataFrame:
        """Add ``is_anomaly`` based on ``sq_dist``. Each row is evaluated independently."""
        return scored.withColumn("is_anomaly", exceeds_radius(self.radius))


@dataclass(frozen=True)
class SigmaRule:
    """Flag rows whose distance is more than ``n_sigmas`` standard deviations above the mean distance."""

    n_sigmas: float
    allows_infinite: ClassVar[bool] = False

    def flag(self, scored: DataFrame, baseline: Column | None = None) -> DataFrame:
        """Add ``distance``, ``threshold`` and ``is_anomaly``.

        The threshold is computed eagerly from the rows matching ``baseline``, or from all rows if it is None.
        """
        distances = scored.withColumn("distance", sqrt("sq_dist"))
        baseline_rows = distances if baseline is None else distances.filter(baseline)
        ((threshold,),) = baseline_rows.agg(
            aggregates.sigma_threshold("distance", self.n_sigmas)
        ).collect()
        return _with_anomaly_flag(
            distances.withColumn("threshold", lit(threshold).cast("double"))
        )


type Rule = RadiusRule | SigmaRule


def compute_distance_statistics(
    scored: DataFrame, group_cols: Sequence[str], n_sigmas: float
) -> DataFrame:
    """Summarise ``distance`` per group, with the mean plus ``n_sigmas`` standard deviations as ``threshold``."""
    return scored.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        aggregates.mean("distance").alias("mean_distance"),
        aggregates.deviation("distance").alias("stddev_distance"),
        F.max("distance").alias("max_distance"),
        aggregates.sigma_threshold("distance", n_sigmas).alias("threshold"),
    )


def compute_robust_thresholds(
    scored: DataFrame, group_cols: Sequence[str], n_sigmas: float
) -> DataFrame:
    """Return each group's median distance plus ``n_sigmas`` standard deviations, estimated from the exact MAD."""
    with cached(scored.select(*group_cols, "distance")) as distances:
        medians = materialise_and_measure(
            exact_medians(distances, group_cols, "distance", "_median")
        )
        abs_deviation = F.abs(col("distance") - col("_median"))
        mads = checkpoint_table(
            exact_medians(
                lookup_join(distances, medians, group_cols),
                group_cols,
                abs_deviation,
                "_spread",
            )
        )
    threshold = col("_median") + n_sigmas * MAD_TO_SIGMA * col("_spread")
    return mads.join(medians.for_join(), list(group_cols)).select(
        *group_cols, threshold.alias("threshold")
    )


def compute_trailing_thresholds(
    scored: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    n_days: int,
    n_sigmas: float,
) -> DataFrame:
    """Return ``n_baseline`` and ``threshold`` per group and date, computed over the preceding ``n_days`` days.

    Rows are pre-aggregated by group and date, so only the daily statistics are pooled.
    """
    daily_stats = scored.groupBy(*group_cols, date_col).agg(
        count("*").alias("size"),
        aggregates.mean("distance").alias("mean"),
        aggregates.variance("distance").alias("variance"),
    )
    weighted_mean = F.sum(col("size") * col("mean")) / F.sum("size")
    baselines = (
        daily_stats.withColumn(
            date_col,
            explode(
                array(*(date_add(date_col, offset + 1) for offset in range(n_days)))
            ),
        )
        .groupBy(*group_cols, date_col)
        .agg(
            F.sum("size").alias("n_baseline"),
            least(greatest(weighted_mean, F.min("mean")), F.max("mean")).alias(
                "pooled_mean"
            ),
            collect_list(struct("size", "mean", "variance")).alias("days"),
        )
    )
    sum_of_squares = aggregate(
        "days",
        lit(0.0),
        lambda acc, day: acc
        + day["size"] * (day["variance"] + (day["mean"] - col("pooled_mean")) ** 2),
    )
    threshold = col("pooled_mean") + n_sigmas * sqrt(sum_of_squares / col("n_baseline"))
    return baselines.select(
        *group_cols, date_col, "n_baseline", threshold.alias("threshold")
    )


def filter_above_thresholds(
    scored: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str],
    default: float | None = None,
) -> DataFrame:
    """Return the rows whose ``distance`` is strictly above their group's ``threshold``.

    Groups without a threshold fall back to ``default``. If that is None, their rows are dropped.
    """
    joined = lookup_join(scored, materialise_and_measure(thresholds), group_cols)
    with_default = joined.withColumn("threshold", coalesce("threshold", lit(default)))
    return with_default.filter(col("distance") > col("threshold"))


def filter_above_sigma(
    scored: DataFrame, group_cols: Sequence[str], n_sigmas: float
) -> DataFrame:
    """Return the rows whose ``distance`` is more than ``n_sigmas`` standard deviations above their group's mean."""
    return filter_above_thresholds(
        scored, compute_distance_statistics(scored, group_cols, n_sigmas), group_cols
    )


def flag_top_fraction(
    scored: DataFrame, fraction: float, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Add ``threshold`` and ``is_anomaly``, flagging the top ``fraction`` by distance to within ``1 / accuracy``."""
    threshold = scored.agg(
        percentile_approx("distance", 1 - fraction, accuracy)
    ).scalar()
    return _with_anomaly_flag(scored.withColumn("threshold", threshold))


def _with_anomaly_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_anomaly", col("distance") > col("threshold"))
