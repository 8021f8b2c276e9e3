"""Arrow batches between Spark and Python use off-heap memory, so they must be small in both directions."""

import numpy as np
import pyarrow as pa

from offcentre.llm import parcels
from offcentre.llm.arrays import mix64
from offcentre.llm.frames import configure_workers


def test_worker_input_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    configure_workers(spark)
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 4000, 'a') AS text"
    )
    batch_sizes = [
        row.n_bytes
        for row in docs_df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
    ]
    assert sum(batch_sizes) >= 8_000_000
    assert max(batch_sizes) < 2_200_000


def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark, setting):
    config_key = "parquet.hadoop.vectored.io.enabled"
    configure_workers(spark)
    assert spark.conf.get(config_key, None) == "false"
    setting(config_key, True)
    configure_workers(spark)
    assert spark.conf.get(config_key) == "true"


def test_full_buffer_is_emitted_in_small_batches_without_losing_records():
    records = np.zeros(
        parcels.PACKED_BYTES // parcels.OCCURRENCE_DTYPE.itemsize,
        parcels.OCCURRENCE_DTYPE,
    )
    records["doc_id"] = np.arange(len(records))
    records["key"] = mix64(records["doc_id"])
    batches = list(parcels.OCCURRENCE_EXCHANGE._packed([records], 64))
    assert max(batch.nbytes for batch in batches) < 2 << 20
    records_by_range = dict(parcels.OCCURRENCE_EXCHANGE._unpacked(batches))
    assert all(
        (range_records["key"] >> 58 == range_id).all()
        for range_id, range_records in records_by_range.items()
    )
    received = np.concatenate(list(records_by_range.values()))
    assert np.array_equal(received[np.argsort(received["doc_id"])], records)
