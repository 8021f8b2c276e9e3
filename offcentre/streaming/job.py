"""Base classes and helpers for running streaming jobs and managing their checkpoint and output folder."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offcentre.functions.features import ListFeatures
from offcentre.functions.periods import month_of
from offcentre.model import ClusterModel, require_model
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_nearest_centre,
)
from offcentre.sources.batch_tables import BatchTable, MonthlyTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamingJob(ABC):
    """Base class for scoring a stream with one model. Restarting with the same ``folder`` resumes from its checkpoint.

    No job sets a watermark, because late data must never be dropped. State is therefore
    kept in RocksDB rather than on the heap, unless the session configures its own state store provider.
    """

    spark: SparkSession
    model: ClusterModel
    folder: str
    radius: float = DEFAULT_RADIUS

    def __post_init__(self) -> None:
        require_model(self.model)

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return self._started(self._writer(stream), **trigger)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's query and sink."""

    def _started(self, writer: DataStreamWriter, **trigger: object) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _temporary_conf_default(self.spark, _STATE_STORE, _ROCKSDB):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _scored(self, df: DataFrame) -> DataFrame:
        """Keep rows with finite features, and add ``cluster_no``, ``sq_dist`` and ``is_anomaly``."""
        scored_df = with_nearest_centre(
            df.filter(self.model.features.finite()), self.model
        )
        return scored_df.withColumn("is_anomaly", exceeds_radius(self.radius))


class MonthlyJob(StreamingJob):
    """Base class for training on each calendar month of ``uploaded_at`` in order, regardless of arrival order.

    Each micro-batch is first staged by month, as ``reading_id`` and finite ``features``. This allows bounded
    batch sizes, avoids caching, and lets a month be reprocessed when late data arrives for an earlier one.
    """

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Stage the whole backlog before processing it, so that each month is read only once."""
        self._started(
            self._storing(stream, then=lambda: None), availableNow=True
        ).awaitTermination()
        self._advance()
        return self.result()

    @abstractmethod
    def _advance(self) -> None:
        """Update the result from the staged rows. Must be idempotent, even after a crash."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._storing(stream, then=self._advance)

    def _storing(self, stream: DataFrame, then: Callable[[], None]) -> DataStreamWriter:
        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._arrived.append(batch_id, batch_df)
            then()

        features = self.model.features
        features_df = stream.filter(features.finite()).select(
            "reading_id",
            features.vector().alias("features"),
            month_of("uploaded_at").alias("upload_month"),
        )
        return features_df.writeStream.foreachBatch(stage_batch)

    @property
    def _arrived(self) -> MonthlyTable:
        schema = "reading_id bigint, features array<double>, upload_month date"
        return MonthlyTable(self.spark, f"{self.folder}/arrived", schema)

    @property
    def _vectors(self) -> ListFeatures:
        return ListFeatures("features", self.model.features.width)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` across all micro-batches, keeping the first row seen.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would skew one task. To limit
    this, each Arrow batch is deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def stateful_sink(
    table: BatchTable, write: Callable[[int, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that passes new batches to ``write``, a method of ``table``.

    A replayed batch is not written again, but is still computed so that Spark commits its state.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.finished():
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_id, batch_df)

    return write_batch


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Temporarily set a config key if it is unset. A streaming query keeps the config it was started with."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
