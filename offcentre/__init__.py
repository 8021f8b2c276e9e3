"""Clustering-based anomaly detection for Spark: flag rows that are far from every cluster centre."""

from offcentre.functions.features import ColumnFeatures, ListFeatures
from offcentre.jobs import (
    Detection,
    Detector,
    Training,
    detect,
    detect_in_csv,
    detect_with_saved_model,
    train,
    train_and_detect,
    train_on_csv,
)
from offcentre.model import Algorithm, ClusterModel
from offcentre.operators.thresholds import RadiusRule, SigmaRule

__all__ = [
    "Algorithm",
    "ClusterModel",
    "ColumnFeatures",
    "Detection",
    "Detector",
    "ListFeatures",
    "RadiusRule",
    "SigmaRule",
    "Training",
    "detect",
    "detect_in_csv",
    "detect_with_saved_model",
    "train",
    "train_and_detect",
    "train_on_csv",
]
