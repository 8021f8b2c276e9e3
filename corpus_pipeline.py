"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction, tokenisation.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, including extra columns with arbitrary names. Every stage returns an empty
DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size, when

from offcentre.llm import bpe
from offcentre.llm.decontamination import drop_contaminated
from offcentre.llm.frames import ensure_min_partitions, unique_column_name
from offcentre.llm.near_duplicates import drop_near_duplicates
from offcentre.llm.quality import drop_low_quality
from offcentre.llm.secret_scan import redact_secrets
from offcentre.llm.vocabulary import read_vocabulary
from offcentre.sources import folders
from offcentre.workspace import new_temp_path, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or outside its language's perplexity range."""
    return drop_low_quality(ensure_min_partitions(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group, plus rows with a null id or no words."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Rows with null text are kept."""
    return drop_contaminated(
        ensure_min_partitions(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. Keeps all rows, even those with null text."""
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(
        ensure_min_partitions(docs).withColumn(original_text_col, col("text"))
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. Null text produces no tokens."""
    return bpe.encode(ensure_min_partitions(docs), read_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is materialised as Parquet under ``output_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage.

    ``resume_from`` is the output directory of an interrupted run on the same documents. The pipeline resumes after
    the last stage committed there. That directory is never modified, and partially written stages are ignored.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    input_path = f"{sf_dir}/documents.parquet"
    pending_stages = STAGES
    for n_completed, (name, _) in enumerate(STAGES, 1):
        if resume_from and folders.exists(spark, f"{resume_from}/{name}/_SUCCESS"):
            input_path = f"{resume_from}/{name}"
            pending_stages = STAGES[n_completed:]
    docs = spark.read.parquet(input_path)
    for name, stage in pending_stages:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the stages' tables")
    parser.add_argument(
        "--resume-from",
        help="output folder of a stopped run, whose finished stages are not repeated",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    encoded_df = run(spark, args.data_dir, args.output_dir, args.resume_from)
    encoded_df.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).fillna(0).show()


if __name__ == "__main__":
    main()
