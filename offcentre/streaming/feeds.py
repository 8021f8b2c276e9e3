"""Streaming jobs that append each anomaly to a table as it arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import DataStreamWriter

from offcentre.functions.formatting import anomaly_message
from offcentre.operators.encoding import text_columns
from offcentre.operators.scoring import exceeds_radius, with_nearest_centre
from offcentre.operators.screening import RowValidator
from offcentre.sources.batch_tables import BatchTable
from offcentre.streaming.job import StreamingJob, deduplicate_stream
from offcentre.workspace import cached

_FINDINGS_SCHEMA = (
    "reading_id bigint, site_id bigint, measured_at timestamp_ntz, cluster_no int, sq_dist double, "
    "features array<double>, finding string"
)
_FILE_COUNTS_SCHEMA = (
    "file_name string, n_records bigint, n_skipped bigint, n_anomalies bigint"
)


class AnomalyFeed(StreamingJob):
    """Append every anomalous reading once, and quarantine readings that cannot be scored.

    Deduplication runs after scoring, so the state store holds only the ids of anomalous and quarantined readings.
    """

    def result(self) -> DataFrame:
        return self._findings("anomaly")

    def quarantine(self) -> DataFrame:
        """Return the readings quarantined for a null or NaN feature."""
        return self._findings("quarantine").drop("cluster_no", "sq_dist")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        has_missing_features = ~self.model.features.complete()
        findings_df = (
            with_nearest_centre(stream, self.model)
            .filter(has_missing_features | exceeds_radius(self.radius))
            .select(
                "reading_id",
                "site_id",
                "measured_at",
                "cluster_no",
                "sq_dist",
                self.model.features.unscaled().vector().alias("features"),
                when(has_missing_features, "quarantine")
                .otherwise("anomaly")
                .alias("finding"),
            )
        )
        writer = deduplicate_stream(findings_df, "reading_id").writeStream
        return (
            writer.format("parquet").partitionBy("finding").option("path", self._path)
        )

    def _findings(self, finding_type: str) -> DataFrame:
        findings_df = self.spark.read.schema(_FINDINGS_SCHEMA).parquet(self._path)
        return findings_df.filter(col("finding") == finding_type).drop("finding")

    @property
    def _path(self) -> str:
        return f"{self.folder}/findings"


@dataclass(kw_only=True)
class FileScorer(StreamingJob):
    """Score a stream of CSV records with a ``file_name`` column, and maintain a summary per file.

    ``schema`` declares the CSV fields. A record is skipped if a text field is null or a feature is null or NaN.
    """

    schema: str

    def __post_init__(self) -> None:
        super().__post_init__()
        report_schema = (
            f"file_name string, {self.schema}, sq_dist double, message string"
        )
        self._report = BatchTable(self.spark, f"{self.folder}/report", report_schema)
        self._counts = BatchTable(
            self.spark, f"{self.folder}/summary", _FILE_COUNTS_SCHEMA
        )

    def result(self) -> DataFrame:
        """Return ``n_records``, ``n_skipped`` and ``n_anomalies`` for every file that has records."""
        counts_df = self._counts.read()
        return counts_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in counts_df.columns[1:])
        )

    def report(self) -> DataFrame:
        """Read the anomalous records, each with its file, distance and a readable message."""
        return self._report.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        validator = RowValidator(
            self.model.features, text_columns(stream), allow_infinite=True
        )
        is_anomaly = when(validator.passes(), exceeds_radius(self.radius))
        scored_df = with_nearest_centre(stream, self.model).withColumn(
            "is_anomaly", is_anomaly
        )
        return scored_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        message = anomaly_message(self.model.features, self.model.algorithm)
        record = when(col("is_anomaly"), struct("*")).alias("record")
        # Cache the batch so the files are parsed once for both tables. Only anomalies retain the full record.
        with cached(batch_df.select("file_name", "is_anomaly", record)) as results_df:
            self._report.append(
                batch_id,
                results_df.filter("is_anomaly").select("record.*").select("*", message),
            )
            counts_df = results_df.groupBy("file_name").agg(
                count("*").alias("n_records"),
                count_if(col("is_anomaly").isNull()).alias("n_skipped"),
                count_if("is_anomaly").alias("n_anomalies"),
            )
            self._counts.append(batch_id, counts_df)
