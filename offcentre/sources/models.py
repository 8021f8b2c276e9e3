"""Model persistence: a catalogue table with one row per model, or a folder containing a single model."""

import dataclasses
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offcentre.functions.features import ColumnFeatures, Features, ListFeatures
from offcentre.model import Algorithm, ClusterModel, SplitTree, TreeNode, require_model
from offcentre.sources import folders
from offcentre.sources.tables import MEASUREMENTS, read_table

MODEL_FILE = "model.json"

# A catalogue is a small configuration table, so more rows than this is treated as an error.
MAX_CATALOGUE_MODELS = 10_000


def read_catalogue(
    catalogue: DataFrame, features: Features, names: Sequence[str] = ()
) -> dict[str, ClusterModel]:
    """Return the requested models from a catalogue table, or all models sorted by name if ``names`` is empty."""
    selected = catalogue.filter(col("model_name").isin(*names)) if names else catalogue
    records = {
        row.model_name: row.asDict() for row in selected.take(MAX_CATALOGUE_MODELS + 1)
    }
    if len(records) > MAX_CATALOGUE_MODELS:
        raise ValueError(
            f"The catalogue holds over {MAX_CATALOGUE_MODELS} models; name the ones to use."
        )
    if missing := [name for name in names if name not in records]:
        raise ValueError(f"The catalogue has no model called {', '.join(missing)}.")
    return {
        name: _model_from_record(records[name], features)
        for name in names or sorted(records)
    }


def saved_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ()
) -> dict[str, ClusterModel]:
    """Return models from a data folder's ``saved_models`` table."""
    return read_catalogue(
        read_table(spark, data_dir, "saved_models"), MEASUREMENTS, names
    )


def read_saved_model(
    spark: SparkSession, data_dir: str, name: str, features: Features = MEASUREMENTS
) -> ClusterModel:
    """Return one model from a data folder's ``saved_models`` table, to be applied to ``features``."""
    return read_catalogue(
        read_table(spark, data_dir, "saved_models"), features, [name]
    )[name]


def save_model(
    spark: SparkSession, model: ClusterModel, folder: str, encoded_cols: Sequence[str]
) -> None:
    """Save a model and the names of its encoded string columns as JSON. An existing model is never overwritten."""
    record = {
        "algorithm_name": require_model(model).algorithm,
        "features": dataclasses.asdict(model.features),
        "coded_columns": encoded_cols,
        "centres": model.centres.tolist(),
        "tree_nodes": model.tree.nodes() if model.tree else None,
    }
    folders.write_bytes(
        spark, f"{folder}/{MODEL_FILE}", json.dumps(record, indent=2).encode()
    )


def load_model(spark: SparkSession, folder: str) -> tuple[ClusterModel, list[str]]:
    """Load the model and column names written by ``save_model``; raise ``ValueError`` if missing or incomplete."""
    path = f"{folder}/{MODEL_FILE}"
    if not folders.exists(spark, path):
        raise ValueError(f"There is no saved model in {folder}.")
    try:
        record = json.loads(folders.read_bytes(spark, path))
        features_cls = ListFeatures if "width" in record["features"] else ColumnFeatures
        return (
            _model_from_record(record, features_cls(**record["features"])),
            record["coded_columns"],
        )
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(
            f"The saved model in {folder} is incomplete: {error!r}"
        ) from error


def _model_from_record(record: Mapping, features: Features) -> ClusterModel:
    nodes = [TreeNode(*node) for node in record["tree_nodes"] or []]
    if bool(nodes) != (
        Algorithm.named(record["algorithm_name"]) is Algorithm.BISECTING
    ):
        raise ValueError("Bisecting models, and only they, must have a split tree.")
    return ClusterModel(
        features, record["centres"], SplitTree.of_nodes(nodes) if nodes else None
    )
