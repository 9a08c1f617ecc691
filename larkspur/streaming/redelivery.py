"""Removing records that a stream delivers twice, with state that does not grow with every record.

A topic numbers its records without gaps, so what has been seen of it is a few
intervals of offsets.  They are kept per partition and block of offsets: a
complete block is one interval, however many records it had, and any number of
tasks can work on one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

# Offsets whose intervals stand in one row of state.
BLOCK = 1 << 16
_BLOCK = "__block"


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which offsets lie in none of the intervals, each once, and the intervals with them.

    Intervals are in order and do not touch; ``ends`` are exclusive.
    """
    at = np.searchsorted(starts, offsets, side="right") - 1
    seen = (at >= 0) & (offsets < np.append(ends, 0)[at])
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    new = first & ~seen
    starts, ends = np.append(starts, offsets[new]), np.append(ends, offsets[new] + 1)
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return new, starts[np.append(True, apart)] if len(starts) else starts, ends[np.append(apart, True)] if len(ends) else ends


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for batch in batches:
        new, starts, ends = add_offsets(starts, ends, batch["kafka_offset"].to_numpy(np.int64))
        yield batch[new].drop(columns=_BLOCK)
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream without those whose partition and offset came before, however late the copy."""
    times = [f.name for f in records.schema.fields if isinstance(f.dataType, TimestampType)]
    # times travel as numbers: pandas would take them for local ones
    plain = records.withColumns({c: F.unix_micros(c) for c in times}).withColumn(_BLOCK, F.floor(F.col("kafka_offset") / BLOCK))
    schema = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in records.schema.fields])
    kept = plain.groupBy("kafka_partition", _BLOCK).applyInPandasWithState(
        _first_deliveries, schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return kept.withColumns({c: F.timestamp_micros(c) for c in times})
