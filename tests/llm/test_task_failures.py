"""Results must not change when tasks fail mid-partition and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from offcentre.llm import bpe
from offcentre.llm.frames import configure_workers
from offcentre.llm.near_duplicates import find_near_duplicates
from offcentre.llm.quality import evaluate_quality
from offcentre.llm.recompression import remove_repeated_words
from offcentre.llm.sharding import assign_shards
from offcentre.llm.suffix_dedup import remove_repeated_bytes
from offcentre.llm.vocabulary import read_vocabulary
from offcentre.sources.local import create_local_dataframe
from tests.llm.made_up import replace_random_words, normalize_rows, generate_text

OPERATORS = {
    "near_duplicates": find_near_duplicates,
    "repeated_bytes": remove_repeated_bytes,
    "repeated_words": remove_repeated_words,
    "quality": lambda docs: evaluate_quality(docs).select(
        "doc_id", "kept", F.round("log_perplexity", 5)
    ),
    "shards": lambda docs: assign_shards(
        docs, 3, octet_length("text"), col("text"), col("doc_id")
    ),
    "token_ids": lambda docs: bpe.encode(docs, read_vocabulary(), chunk_chars=300),
}


def with_and_without_failures(name, folder):
    """Return an operator's baseline rows, its rows when every input task fails once, and the failed task count."""
    spark = (
        SparkSession.builder.master("local[2, 2]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", folder)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setJobGroup(name, name)
    configure_workers(spark)

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("The task is lost.")
            yield batch.slice(len(batch) // 2)

    rows = [
        (i, replace_random_words(generate_text(i % 10, 150), i, i % 3), "one")
        for i in range(40)
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    failing_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    results = [
        normalize_rows(OPERATORS[name](df).collect()) for df in (docs, failing_docs)
    ]
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return *results, sum(stage.numFailedTasks for stage in stages if stage)


@pytest.fixture(scope="module")
def other_process():
    """Provide a separate process, as the shared session never retries tasks and a process allows one SparkContext."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_drop_or_duplicate_rows(other_process, tmp_path, name):
    baseline_rows, retried_rows, n_failed = other_process.submit(
        with_and_without_failures, name, str(tmp_path)
    ).result()
    assert n_failed > 0
    assert len(baseline_rows) == 40
    assert retried_rows == baseline_rows
