"""Tests for the size limit on the Arrow batches of text passed to a task."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.llm.corpus import BATCH_BYTES, BATCH_BYTES_SETTING, select_texts

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 9_000_000])
def test_batch_size_respects_session_limit_or_default(spark, own_limit):
    session = spark.newSession()
    limit = own_limit or BATCH_BYTES
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    text = F.repeat(F.lit("a"), TEXT_BYTES).alias("text")
    docs = session.range(200, numPartitions=1).select(F.col("id").alias("doc_id"), text)

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"bytes": [len(batch) * TEXT_BYTES]}) for batch in batches
        )

    sizes = [
        size
        for (size,) in select_texts(docs)
        .mapInArrow(get_batch_sizes, "bytes long")
        .collect()
    ]

    assert sum(sizes) == 200 * TEXT_BYTES
    assert abs(max(sizes) - limit) <= TEXT_BYTES
