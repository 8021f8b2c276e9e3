"""Streaming k-means with exponential decay of older data."""

import datetime
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offcentre.functions import kernels
from offcentre.model import ClusterModel
from offcentre.operators.scoring import with_nearest_centre
from offcentre.sources.batch_tables import BatchTable
from offcentre.sources.local import create_local_dataframe
from offcentre.streaming.job import MonthlyJob

_SCHEMA = "upload_month date, cluster_no int, centre array<double>, weight double, n_parts int, sums array<double>"


class _CentreUpdate(NamedTuple):
    """Per-cluster row counts and coordinate sums over the first ``n_parts`` staged parts of a month."""

    month: datetime.date
    n_parts: int
    sums: np.ndarray


class OnlineKMeans(MonthlyJob):
    """Update the model's centres once per calendar month of ``uploaded_at``, starting with weight 0.

    An update assigns the month's rows to the nearest centre and multiplies all weights by ``decay``.
    A centre ``c`` of weight ``w`` whose ``n`` rows sum to ``s`` then becomes ``(w*c + s) / (w + n)``.

    The result does not depend on arrival order. A month's new rows are added to its stored sums, and
    any later months are then recomputed, because the centres their rows were assigned to have changed.
    """

    decay = 0.5

    def result(self) -> DataFrame:
        """Return ``cluster_no``, ``centre`` and ``weight`` after the last update."""
        records = zip(
            range(self.model.k), *self._after(self._stored_updates()), strict=True
        )
        return create_local_dataframe(
            self.spark, records, "cluster_no int, centre array<double>, weight double"
        )

    def history(self) -> DataFrame:
        """Return a snapshot of the centres and weights after each month."""
        return self._table.read().drop("n_parts", "sums")

    def _advance(self) -> None:
        parts_by_month = self._arrived.months()
        valid_updates = {update.month: update for update in self._stored_updates()}
        updates = []
        for month, parts in parts_by_month.items():
            _, n_processed, sums = valid_updates.get(month, (month, 0, 0.0))
            if n_processed == len(parts):
                updates.append(valid_updates[month])
                continue
            new_sums = self._assign_and_sum(
                self._arrived.rows_in(parts[n_processed:]), self._after(updates)[0]
            )
            updates.append(_CentreUpdate(month, len(parts), sums + new_sums))
            # Invalidate later months and omit them from the stored state, so they are recomputed even after a crash.
            valid_updates.clear()
            self._store(f"{sum(map(len, parts_by_month.values()))}-{month}", updates)

    def _assign_and_sum(self, df: DataFrame, centres: np.ndarray) -> np.ndarray:
        sum_exprs = (expr(f"sum({term})") for term in ["1D", *self._vectors.terms()])
        sums_df = (
            with_nearest_centre(df, ClusterModel(self._vectors, centres))
            .groupBy("cluster_no")
            .agg(*sum_exprs)
        )
        sums = np.zeros((len(centres), 1 + self._vectors.width))
        for cluster_no, *cluster_sums in sums_df.collect():
            sums[cluster_no] = cluster_sums
        return sums

    def _after(self, updates: Sequence[_CentreUpdate]) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and weights after applying the updates in order."""
        centres = self.model.centres
        weights = np.zeros((self.model.k, 1))
        for update in updates:
            totals = self.decay * np.hstack([weights, weights * centres]) + update.sums
            centres = np.where(
                update.sums[:, :1] > 0, kernels.update_centres(centres, totals), centres
            )
            weights = totals[:, :1]
        return centres, weights[:, 0]

    def _store(self, batch_id: str, updates: Sequence[_CentreUpdate]) -> None:
        records = []
        for n_applied, (month, n_parts, sums) in enumerate(updates, 1):
            centres, weights = self._after(updates[:n_applied])
            records += [
                (month, i, centres[i], weights[i], n_parts, sums[i])
                for i in range(self.model.k)
            ]
        self._table.replace(
            batch_id, create_local_dataframe(self.spark, records, _SCHEMA).coalesce(1)
        )

    def _stored_updates(self) -> list[_CentreUpdate]:
        by_month = groupby(
            sorted(self._table.read().collect()), attrgetter("upload_month", "n_parts")
        )
        return [
            _CentreUpdate(*key, np.array([row.sums for row in rows]))
            for key, rows in by_month
        ]

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/centres", _SCHEMA)
