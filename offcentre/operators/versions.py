"""Point-in-time scoring: score each row with the model version valid for its group at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, flatten, lead, lit, size

from offcentre.functions.features import Features
from offcentre.operators.joins import lookup_join, materialise_and_measure
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_nearest_centre_from_column,
)


def score_as_of(
    rows: DataFrame,
    features: Features,
    group_col: str,
    timestamp_col: str,
    versions: DataFrame,
) -> DataFrame:
    """Add ``version_id``, ``cluster_no``, ``sq_dist`` and ``is_anomaly``; all are null if no version matches.

    ``versions`` must contain the group column, ``version_id``, ``valid_from``, ``radius`` (null for the
    default) and ``centres``. Each version is valid until the next one starts, and ties on ``valid_from``
    go to the highest id. Each row therefore matches at most one version, without sorting ``rows`` by time.
    """
    valid_to = lead("valid_from").over(
        Window.partitionBy(group_col).orderBy("valid_from", "version_id")
    )
    validity_intervals = versions.select(
        group_col,
        "version_id",
        col("valid_from").alias("_from"),
        valid_to.alias("_until"),
        coalesce("radius", lit(DEFAULT_RADIUS)).alias("_radius"),
        flatten("centres").alias("_coordinates"),
    )
    ((max_k,),) = versions.agg(F.max(size("centres"))).collect()
    as_of_condition = (col("_from") <= col(timestamp_col)) & (
        col("_until").isNull() | (col(timestamp_col) < col("_until"))
    )
    joined = lookup_join(
        rows, materialise_and_measure(validity_intervals), [group_col], as_of_condition
    )
    scored = with_nearest_centre_from_column(
        joined, features, "_coordinates", max_k or 1
    )
    flagged = scored.withColumn("is_anomaly", exceeds_radius(col("_radius")))
    return flagged.drop("_from", "_until", "_radius", "_coordinates")
