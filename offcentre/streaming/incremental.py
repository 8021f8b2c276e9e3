"""Incremental scoring into a single verdict table, in scheduled batches of one upload month each."""

import datetime
import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, unix_micros, when

from offcentre.functions.periods import in_month, month_of
from offcentre.model import ClusterModel, require_model
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_nearest_centre,
)
from offcentre.sources import folders
from offcentre.sources.batch_tables import BatchTable
from offcentre.sources.local import create_local_dataframe

_VERDICT_SCHEMA = "reading_id bigint, upload_month date, cluster_no int, sq_dist double, verdict string"
_FILE_SCHEMA = "path string, length bigint, modified_at bigint"


class VerdictTable:
    """One verdict per ``reading_id``: ``normal``, ``anomaly``, or ``unscored`` for a null or NaN feature."""

    def __init__(
        self,
        spark: SparkSession,
        model: ClusterModel,
        folder: str,
        radius: float = DEFAULT_RADIUS,
    ) -> None:
        self._spark = spark
        self._model = require_model(model)
        self._radius = radius
        self._verdicts = BatchTable(spark, f"{folder}/verdicts", _VERDICT_SCHEMA)
        self._finished_files = BatchTable(
            spark, f"{folder}/finished_files", _FILE_SCHEMA
        )

    def catch_up(self, path: str, schema: str) -> DataFrame:
        """Score and merge the new files of a Parquet table, earliest month first, and return all verdicts.

        Files processed by an earlier run are skipped. Each batch covers one upload month of the remaining files
        and inserts only ids that are not already in the verdict table.
        """
        listing_df = self._spark.read.format("binaryFile").load(path)
        files_df = listing_df.select("path", "length", unix_micros("modificationTime"))
        if new_files := sorted(
            files_df.subtract(self._finished_files.read()).collect()
        ):
            files_hash = hashlib.sha256(repr(new_files).encode()).hexdigest()[:16]
            by_month = self._scan((file.path for file in new_files), schema).groupBy(
                month_of("uploaded_at")
            )
            for month, uris in sorted(
                by_month.agg(collect_set("_metadata.file_path")).collect()
            ):
                verdicts_df = self.score_month(
                    self._scan(map(unquote, uris), schema), month
                )
                # Duplicates of a reading share its first upload time, so ids can only conflict within a month.
                self._verdicts.merge_new(
                    f"{month}-{files_hash}",
                    verdicts_df,
                    "reading_id",
                    rivals=str(month),
                )
            self._finished_files.append(
                files_hash,
                create_local_dataframe(self._spark, new_files, _FILE_SCHEMA).coalesce(
                    1
                ),
            )
        return self.read()

    def score_month(self, readings_df: DataFrame, month: datetime.date) -> DataFrame:
        """Return verdicts for the readings uploaded in ``month``, deduplicated by id, without storing them."""
        scored_df = with_nearest_centre(
            readings_df.filter(in_month("uploaded_at", month)), self._model
        )
        verdict = (
            when(exceeds_radius(self._radius), "anomaly")
            .when(~exceeds_radius(self._radius), "normal")
            .otherwise("unscored")
        )
        projected_df = scored_df.select(
            "reading_id", lit(month).alias("upload_month"), "cluster_no", "sq_dist"
        )
        return projected_df.dropDuplicates(["reading_id"]).withColumn(
            "verdict", verdict
        )

    def read(self) -> DataFrame:
        """Return the verdicts of all committed batches."""
        return self._verdicts.read()

    def _scan(self, paths: Iterable[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(folders.literal, paths))
