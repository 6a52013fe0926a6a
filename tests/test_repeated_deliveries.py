"""Repeated deliveries in any order, over restarts, and the state they need. The messages are made up for the tests."""

import datetime
import random

from ledgerflow.schemas import ENVELOPE_SCHEMA
from ledgerflow.streaming.repeats import BLOCK, distinct_messages_stream
from ledgerflow.streaming.runner import append_to_parquet, drain

BASE = datetime.datetime(2020, 6, 10, tzinfo=datetime.timezone.utc)


def test_each_offset_passes_once_and_state_grows_with_blocks(spark, work):
    rng = random.Random(9)
    offsets = [(p, o) for p in range(2) for o in [*range(3000), *range(5 * BLOCK - 5, 5 * BLOCK + 5)]]
    deliveries = offsets + rng.choices(offsets, k=2000)
    rng.shuffle(deliveries)
    rows = []
    for part in range(3):
        for p, o in deliveries[part::3]:
            rows.append(("made-up", None if o % 7 == 0 else b"k", f"{p}/{o}".encode(), p, o, BASE + datetime.timedelta(seconds=o)))
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")
        rows = []
        messages = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{work}/in")
        query = drain(append_to_parquet(distinct_messages_stream(messages), f"{work}/out", f"{work}/checkpoint"))
    found = spark.read.parquet(f"{work}/out").collect()
    assert sorted((r.partition, r.offset) for r in found) == sorted(offsets)
    assert all(r.value.decode() == f"{r.partition}/{r.offset}" and (r.key is None) == (r.offset % 7 == 0) for r in found)
    # Per partition: three blocks with messages, each with a bitmap and its share of Spark's own bookkeeping.
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) <= 2 * 3 * 3
