"""Dropping repeated deliveries of stream messages, however late they arrive.

A message is known by its topic, partition and offset. Instead of every message
ever seen, the state keeps one bitmap for each block of offsets, half a kilobyte
for ``BLOCK`` messages, and a copy is told by its bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..session import use_rocksdb_state

BLOCK = 4096
_PLACE, _BLOCK = "offset_place", "offset_block"


class FirstDeliveries(StatefulProcessor):
    """Lets the first message of each offset in a block pass."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        bits = np.zeros(BLOCK + 8, np.uint8)
        if self.seen.exists():
            bits = np.unpackbits(np.frombuffer(self.seen.get()[0], np.uint8))
        for messages in rows:
            place = messages[_PLACE].to_numpy()
            new = (bits[place] == 0) & ~messages[_PLACE].duplicated().to_numpy()
            bits[place] = 1
            yield messages.loc[new].drop(columns=_PLACE)
        self.seen.update((np.packbits(bits).tobytes(),))

    def close(self) -> None:
        pass


def distinct_messages_stream(messages: DataFrame, repeats: bool = True) -> DataFrame:
    """The first delivery of every (topic, partition, offset) of a stream; late messages pass like any other.

    Messages without an offset count as copies of each other within their
    partition. Queries over the result keep their state in RocksDB. With
    ``repeats=False`` nothing is dropped and no state is kept: Spark's Kafka
    source reads each offset once per checkpoint, while message folders can
    hold copies.
    """
    if not repeats:
        return messages
    use_rocksdb_state(messages.sparkSession)
    placed = messages.withColumns({
        _BLOCK: F.floor(F.col("offset") / BLOCK),
        _PLACE: F.coalesce(F.pmod("offset", F.lit(BLOCK)), F.lit(BLOCK)).cast("int")})
    return placed.groupBy("topic", "partition", _BLOCK).transformWithStateInPandas(
        FirstDeliveries(), placed.drop(_PLACE).schema, "append", "none").drop(_BLOCK)
