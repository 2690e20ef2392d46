"""SHA-256 digests of values that may be split across multiple rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, sha2
from pyspark.sql.pandas.types import to_arrow_schema

from basketweave.llm.batches import limit_arrow_batch_size, encode_utf8


def digest_parts(
    df: DataFrame,
    key_col: str,
    part_col: str,
    hash_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute hex digests of ``hash_cols`` and totals of ``sum_cols`` per ``key_col``.

    Rows with a null ``part_col`` are unsplit and are hashed without a shuffle. Other rows are
    concatenated in ``part_col`` order, treating nulls as empty. Hashing is sequential, so all parts
    of a key stream through one task, which holds only one batch in memory at a time.
    """
    limit_arrow_batch_size(df.sparkSession)
    counts = [col(name).cast("long").alias(name) for name in sum_cols]
    digests = [sha2(name, 256).alias(name) for name in hash_cols]
    unsplit_df = df.where(isnull(part_col)).select(key_col, *digests, *counts)
    schema = to_arrow_schema(unsplit_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, parts in groupby(rows, itemgetter(key_col)):
            hashers, totals = {
                name: hashlib.sha256() for name in hash_cols
            }, dict.fromkeys(sum_cols, 0)
            for part in parts:
                for name in hash_cols:
                    hashers[name].update(part[name])
                for name in sum_cols:
                    totals[name] += part[name] or 0
            hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key} | hex_digests | totals], schema
            )

    texts = [encode_utf8(name).alias(name) for name in hash_cols]
    parts_df = df.where(isnotnull(part_col)).select(key_col, part_col, *texts, *counts)
    sorted_df = parts_df.repartition(key_col).sortWithinPartitions(key_col, part_col)
    return unsplit_df.union(sorted_df.mapInArrow(digest_partition, unsplit_df.schema))
