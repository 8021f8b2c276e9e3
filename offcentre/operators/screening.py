"""Validate rows and quarantine those that cannot be clustered or scored, so that none are silently dropped."""

import enum
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from offcentre.functions.features import Features
from offcentre.operators.encoding import all_not_null

log = logging.getLogger(__name__)


class RejectionReason(enum.StrEnum):
    """The reason a row is quarantined. Only the first matching reason is reported."""

    NULL_CATEGORY = "null_category"
    WRONG_LENGTH = "wrong_length"
    MISSING_FEATURE = "missing_feature"
    INFINITE_FEATURE = "infinite_feature"


@dataclass(frozen=True, eq=False)
class ValidationResult:
    """The valid rows, and the number of quarantined rows per rejection reason."""

    usable: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class RowValidator:
    """Row-level validation rules for a job.

    ``categories`` are string columns that must not be null. ``allow_infinite`` is for radius-based detection,
    where an infinite feature is simply an anomaly. ``strict`` raises an error on a null or NaN feature, or a
    feature array of the wrong length.
    """

    features: Features
    categories: Sequence[str] = ()
    allow_infinite: bool = False
    strict: bool = False

    def passes(self) -> Column:
        """Return a predicate that is true for valid rows and false otherwise."""
        has_valid_features = (
            self.features.complete() if self.allow_infinite else self.features.finite()
        )
        return all_not_null(self.categories) & has_valid_features

    def problem(self) -> Column:
        """Return the row's ``RejectionReason``, or null if it is valid."""
        return (
            when(self.passes(), None)
            .when(~all_not_null(self.categories), RejectionReason.NULL_CATEGORY.value)
            .when(self.features.misshapen(), RejectionReason.WRONG_LENGTH.value)
            .when(~self.features.complete(), RejectionReason.MISSING_FEATURE.value)
            .otherwise(RejectionReason.INFINITE_FEATURE.value)
        )

    def set_aside(self, df: DataFrame, folder: str) -> ValidationResult:
        """Quarantine invalid rows in a new Parquet ``folder``, with the reason in ``problem``, and count them."""
        self.features.check(df.schema)
        observation = Observation()
        rejected_df = df.filter(~self.passes()).withColumn("problem", self.problem())
        rejected_df.observe(observation, *rejection_count_metrics()).write.parquet(
            folder
        )
        return ValidationResult(
            df.filter(self.passes()), self.checked_counts(observation, folder)
        )

    def checked_counts(self, observation: Observation, folder: str) -> dict[str, int]:
        """Return the non-zero ``rejection_count_metrics`` of a completed write; raise on strict-mode violations."""
        metrics = observation.get
        counts = {
            reason.value: metrics[reason]
            for reason in RejectionReason
            if metrics.get(reason)
        }
        if self.strict and counts.keys() & {
            RejectionReason.MISSING_FEATURE,
            RejectionReason.WRONG_LENGTH,
        }:
            raise ValueError(
                f"Some rows have null, NaN or absent features: {counts}. They are in {folder}."
            )
        log.info("Set aside %d rows in %s: %s", sum(counts.values()), folder, counts)
        return counts


def rejection_count_metrics() -> list[Column]:
    """Return ``observe`` metrics that count each rejection reason in the ``problem`` column during a write."""
    return [
        count_if(col("problem") == reason.value).alias(reason.value)
        for reason in RejectionReason
    ]
