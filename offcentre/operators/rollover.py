"""Replace the active model, keeping cluster numbers stable and stored predictions up to date."""

import hashlib
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offcentre.functions import kernels
from offcentre.functions.features import ListFeatures
from offcentre.functions.names import column, quote_identifier
from offcentre.model import ClusterModel, SplitTree, require_model
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_nearest_centre,
)
from offcentre.sources import folders
from offcentre.sources.batch_tables import BatchTable
from offcentre.sources.models import MODEL_FILE, load_model, save_model

_PREVIOUS_COLUMN_NAMES = {
    "cluster_no": "old_cluster_no",
    "sq_dist": "old_sq_dist",
    "is_anomaly": "was_anomaly",
}


class ModelRollover:
    """Manages a folder holding the active model and its per-row predictions, identified by an integer ``key``.

    Features are stored with the predictions, so a rollover is one table scan without a join. It writes the
    model first and the new snapshot last: until that completes, readers see the old model and its predictions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, radius: float = DEFAULT_RADIUS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = key
        self._radius = radius
        schema = (
            f"{quote_identifier(key)} bigint, features array<double>, cluster_no int, sq_dist double, is_anomaly boolean, "
            "old_cluster_no int, old_sq_dist double, was_anomaly boolean"
        )
        self._table = BatchTable(spark, f"{folder}/verdicts", schema)

    def begin(self, df: DataFrame, model: ClusterModel) -> None:
        """Save the initial model and score the distinct rows with finite features. No-op if already initialised."""
        if not self._table.finished():
            features = require_model(model).features
            vectors_df = df.filter(features.finite()).select(
                column(self._key), features.vector().alias("features")
            )
            self._store(
                vectors_df.distinct().withColumns(
                    dict.fromkeys(_PREVIOUS_COLUMN_NAMES.values(), lit(None))
                ),
                model,
            )

    def roll_over(self, new_model: ClusterModel) -> None:
        """Align ``new_model`` with the active model's cluster numbers, save it and rescore every row. Idempotent."""
        active_model = self.model()
        new_model = align_cluster_numbers(active_model, require_model(new_model))
        if not np.array_equal(new_model.centres, active_model.centres):
            previous_df = (
                self.verdicts()
                .drop(*_PREVIOUS_COLUMN_NAMES.values())
                .withColumnsRenamed(_PREVIOUS_COLUMN_NAMES)
            )
            self._store(previous_df, new_model)

    def model_folder(self) -> str:
        """Return the path of the active model, as accepted by ``detect_with_saved_model``."""
        if not (versions := self._table.finished()):
            raise ValueError(f"There is no model in {self._folder} yet.")
        return f"{self._folder}/models/{versions[-1]}"

    def model(self) -> ClusterModel:
        """Load the active model."""
        return load_model(self._spark, self.model_folder())[0]

    def verdicts(self) -> DataFrame:
        """Return each row's predictions from the active model and the previous one."""
        return self._table.read()

    def changes(self) -> DataFrame:
        """Return the predictions whose cluster or anomaly flag changed in the last rollover."""
        return self.verdicts().filter(
            "cluster_no != old_cluster_no OR is_anomaly != was_anomaly"
        )

    def _store(self, vectors_df: DataFrame, model: ClusterModel) -> None:
        version = f"{len(self._table.finished()) + 1}-{hashlib.sha256(model.centres.tobytes()).hexdigest()[:12]}"
        folder = f"{self._folder}/models/{version}"
        if not folders.exists(self._spark, f"{folder}/{MODEL_FILE}"):
            save_model(self._spark, model, folder, [])
        scored_df = with_nearest_centre(
            vectors_df,
            ClusterModel(ListFeatures("features", model.features.width), model.centres),
        )
        self._table.replace(
            version, scored_df.withColumn("is_anomaly", exceeds_radius(self._radius))
        )


def align_cluster_numbers(old: ClusterModel, new: ClusterModel) -> ClusterModel:
    """Match each old centre to a distinct new centre, and reorder the new centres so matches share a number.

    The matching minimises total squared distance. On a tie, number 0 goes to the lowest-index new centre, then
    number 1, and so on. Unmatched new centres are appended in their original order.
    """
    if new.k < old.k or new.features.terms() != old.features.terms():
        raise ValueError(
            "A successor needs the same features, and at least as many centres."
        )
    exact_costs = [
        list(map(Fraction, row))
        for row in kernels.squared_distances(new.centres.T, old.centres).tolist()
    ]
    # Scale costs to integers and encode the assignment in the low-order digits to break ties without rounding.
    scale = max(cost.denominator for row in exact_costs for cost in row) * new.k**old.k
    matched_indices = _solve_linear_assignment(
        [
            [
                int(cost * scale) + new_idx * new.k ** (old.k - 1 - old_idx)
                for new_idx, cost in enumerate(row)
            ]
            for old_idx, row in enumerate(exact_costs)
        ]
    )
    order = [
        *matched_indices,
        *(new_idx for new_idx in range(new.k) if new_idx not in matched_indices),
    ]
    tree = new.tree and SplitTree(
        new.tree.centres, tuple(new.tree.leaves[new_idx] for new_idx in order)
    )
    return ClusterModel(new.features, new.centres[order], tree)


def _solve_linear_assignment(costs: list[list[int]]) -> list[int]:
    """Assign each row a distinct column at minimum total cost, using one shortest augmenting path per row.

    Along a path, the new row takes a column and each displaced row is reassigned, until a free column is reached.
    """
    columns, row_by_col = range(len(costs[0])), {}
    for row, row_costs in enumerate(costs):
        path_costs = list(row_costs)
        predecessors = dict.fromkeys(columns)
        pending = set(row_by_col)
        while pending:
            col = min(pending, key=path_costs.__getitem__)
            pending.remove(col)
            for next_col in columns:
                path_cost = (
                    path_costs[col]
                    - costs[row_by_col[col]][col]
                    + costs[row_by_col[col]][next_col]
                )
                if path_cost < path_costs[next_col]:
                    path_costs[next_col], predecessors[next_col] = path_cost, col
                    pending |= {next_col} & row_by_col.keys()
        path_col = min(
            (free_col for free_col in columns if free_col not in row_by_col),
            key=path_costs.__getitem__,
        )
        while predecessors[path_col] is not None:
            row_by_col[path_col], path_col = (
                row_by_col[predecessors[path_col]],
                predecessors[path_col],
            )
        row_by_col[path_col] = row
    return sorted(row_by_col, key=row_by_col.get)
