"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    crc32,
    lit,
    make_valid_utf8,
)

from offcentre.functions.names import column
from offcentre.workspace import (
    limit_arrow_batch_bytes,
    new_temp_path,
    distribute_package,
    materialize_to_parquet,
)

# Composite key for an input row: the id, plus a checksum of the text to disambiguate duplicate ids.
IDENTITY_COLUMNS = ["doc_id", "variant"]

# Models store one table per language, so this limit bounds their size.
MAX_LANGUAGES = 800

# Bytes of text per batch sent to a Python worker. The output can be many times larger, and both are held off-heap.
_BATCH_BYTES = 2 << 20

# Vectored reads fetch a row group's whole text column at once, which needs additional off-heap buffers.
_VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def configure_workers(spark: SparkSession, batch_bytes: int = _BATCH_BYTES) -> None:
    """Ship the library to the Python workers, limit the Arrow batch size and disable vectored Parquet reads.

    Settings already configured by the application are not overridden.
    """
    distribute_package(spark)
    limit_arrow_batch_bytes(spark, batch_bytes)
    if all(
        spark.conf.get(prefix + _VECTORED_READS_SETTING, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(_VECTORED_READS_SETTING, False)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with at least one partition per core."""
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than there are cores; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory, so it is computed once and survives executor loss."""
    return materialize_to_parquet(df, new_temp_path(df.sparkSession, label))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitise_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def identity_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the ``IDENTITY_COLUMNS`` expressions for a table of documents."""
    checksum = crc32(coalesce(column(text_column).cast("binary"), lit(b"")))
    return [column(id_column).cast("long").alias("doc_id"), checksum.alias("variant")]


def count_by_language(docs: DataFrame, language_column: str) -> dict[str | None, int]:
    """Count documents per language, sorted by language name. Null counts as a separate language and sorts first."""
    counts_df = docs.groupBy(
        column(language_column).cast("string").alias("language")
    ).count()
    counts = dict(counts_df.orderBy("language").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_column} has over {MAX_LANGUAGES} values, so it cannot hold languages."
        )
    return counts


def language_index(language: Column, languages: Sequence[str | None]) -> Column:
    """Return the index of a row's language in ``languages``, or -1 if it is not listed."""
    index = (
        array_position(
            array(*map(lit, languages)).cast("array<string>"), language.cast("string")
        )
        - 1
    )
    return coalesce(index, lit(languages.index(None) if None in languages else -1))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "record")
    temp_df = df.withColumn(temp_column, struct)
    return temp_df.withColumns(
        {
            name: temp_df[temp_column][name]
            for name in temp_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
