"""Streaming jobs that maintain tables of anomaly rates, distance statistics, plant statuses and incidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, sqrt, window
from pyspark.sql.streaming import DataStreamWriter

from offcentre.operators.thresholds import compute_distance_statistics
from offcentre.sources.batch_tables import BatchTable, KeyedTable
from offcentre.streaming.job import StreamingJob, stateful_sink, deduplicate_stream

_WINDOWS_SCHEMA = "site_id bigint, window_start timestamp_ntz, n_rows bigint, n_anomalies bigint, anomaly_rate double"
_STATISTICS_SCHEMA = "cluster_no int, n_rows bigint, mean_distance double, stddev_distance double, max_distance double, threshold double"
_STATUS_SCHEMA = "plant_id bigint, reading_id bigint, measured_at timestamp_ntz, cluster_no int, sq_dist double, is_anomaly boolean"
_SLOTS_SCHEMA = "site_id bigint, slot timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, n_anomalies bigint"


@dataclass(kw_only=True)
class SiteRateMonitor(StreamingJob):
    """Track anomaly rates per site over sliding event-time windows. Late rows update the windows they fall in.

    State and shuffle hold one pair of counts per site and window, regardless of the number of readings.
    """

    length: str = "24 hours"
    step: str = "6 hours"

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rates_df = (
            self._scored(stream.dropna(subset=["site_id", "measured_at"]))
            .groupBy(
                "site_id",
                window("measured_at", self.length, self.step)["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                count("*").alias("n_rows"), count_if("is_anomaly").alias("n_anomalies")
            )
            .withColumn("anomaly_rate", col("n_anomalies") / col("n_rows"))
        )
        table = self._table()
        return rates_df.writeStream.outputMode("update").foreachBatch(
            stateful_sink(table, table.upsert)
        )

    def _table(self) -> KeyedTable:
        key_cols = ["site_id", "window_start"]
        return KeyedTable(
            self.spark,
            f"{self.folder}/windows",
            _WINDOWS_SCHEMA,
            key_cols,
            version=["n_rows"],
        )


@dataclass(kw_only=True)
class DistanceMonitor(StreamingJob):
    """Publish each cluster's running distance statistics and threshold after every micro-batch."""

    n_sigmas: float = 2.0

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self._scored(stream).withColumn("distance", sqrt("sq_dist"))
        stats_df = compute_distance_statistics(scored_df, ["cluster_no"], self.n_sigmas)
        table = self._table()
        return stats_df.writeStream.outputMode("complete").foreachBatch(
            stateful_sink(table, table.replace)
        )

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/statistics", _STATISTICS_SCHEMA)


class PlantStatusMonitor(StreamingJob):
    """Upsert each plant's cluster and anomaly flag from its latest reading. Older readings never replace newer ones."""

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        table = self._table()
        status_df = self._scored(
            stream.dropna(subset=["plant_id", "measured_at"])
        ).select(table.schema.names)
        return status_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
        )

    def _table(self) -> KeyedTable:
        version_cols = ["measured_at", "reading_id"]
        return KeyedTable(
            self.spark,
            f"{self.folder}/status",
            _STATUS_SCHEMA,
            ["plant_id"],
            version_cols,
        )


@dataclass(kw_only=True)
class IncidentMonitor(StreamingJob):
    """Sessionize each site's anomalies into incidents, which end after more than ``gap`` without an anomaly.

    The stream counts distinct anomalies in tumbling windows (slots) of length ``gap``, so a slot never spans two
    incidents and a high-volume site is spread over many keys. A site has at most one slot per gap length. Slots
    are merged into incidents on read, so a late anomaly can merge two incidents.
    """

    gap: str = "30 minutes"

    def result(self) -> DataFrame:
        site_window = Window.partitionBy("site_id").orderBy("slot")
        previous_end = lag("ended_at").over(site_window)
        slots_df = self._table().read()
        return (
            slots_df.withColumn(
                "follows_gap",
                col("started_at") > previous_end + expr(f"INTERVAL {self.gap}"),
            )
            .withColumn("incident_no", count_if("follows_gap").over(site_window))
            .groupBy("site_id", "incident_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_anomalies").alias("n_anomalies"),
            )
            .drop("incident_no")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        anomalies_df = self._scored(
            stream.dropna(subset=["site_id", "measured_at"])
        ).filter("is_anomaly")
        slots_df = (
            deduplicate_stream(
                anomalies_df.select("reading_id", "site_id", "measured_at"),
                "reading_id",
            )
            .groupBy("site_id", window("measured_at", self.gap)["start"].alias("slot"))
            .agg(
                F.min("measured_at").alias("started_at"),
                F.max("measured_at").alias("ended_at"),
                count("*").alias("n_anomalies"),
            )
        )
        table = self._table()
        return slots_df.writeStream.outputMode("update").foreachBatch(
            stateful_sink(table, table.upsert)
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/slots",
            _SLOTS_SCHEMA,
            ["site_id", "slot"],
            version=["n_anomalies"],
        )
