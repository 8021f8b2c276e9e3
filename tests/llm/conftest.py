import pyarrow.parquet as pq
import pytest

from offcentre import limits
from offcentre.llm import kneser_ney, near_duplicates, parcels, repeats
from offcentre.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return ``(doc_id, text)`` for every sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def tight_bounds(monkeypatch, setting):
    """Lower the size limits, so that small corpora exercise the large-corpus code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(parcels, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 7)
    monkeypatch.setattr(repeats, "HOT_RUNS", 5)
    monkeypatch.setattr(repeats, "HOT_ANCHORS", 10)
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 1000)
    monkeypatch.setattr(kneser_ney, "COMMON_GRAMS", 300)
    monkeypatch.setattr(kneser_ney, "SHARD_WEIGHTS", 100)


@pytest.fixture(params=["default_bounds", "tight_bounds"])
def any_bounds(request):
    """Run a test on both the small-corpus and the large-corpus code paths."""
    if request.param == "tight_bounds":
        request.getfixturevalue("tight_bounds")
