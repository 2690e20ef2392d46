"""Batching utilities that limit Python worker memory use regardless of partition or text size."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_STRETCH_BYTES = 2**18
_SPACE = re.compile(rb"\s")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session sets its own limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the full text in chunks of about 256 KB, splitting only before ASCII whitespace."""
    start = 0
    while start < len(text):
        match = _SPACE.search(text, start + _STRETCH_BYTES)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return offsets + np.arange(len(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    limit: int,
    weight: str | None = None,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``keys`` into tables without splitting any group.

    A table's size exceeds ``limit`` by less than one group. Size is the row count, or the sum of
    the ``weight`` column if given.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        weights = (
            buffer[weight].to_numpy() if weight else np.ones(len(buffer), np.int64)
        )
        group_starts = find_run_starts(*(buffer[key].to_numpy() for key in keys))
        weight_offsets = (np.cumsum(weights) - weights)[group_starts]
        split_points = group_starts[find_run_starts(weight_offsets // limit)]
        for start, stop in pairwise(split_points):
            yield buffer[start:stop]
        buffer = buffer[split_points.max(initial=0) :]
    if buffer:
        yield buffer
