"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Both run in a single pass without a shuffle. The vocabulary is broadcast, as its size does not
depend on the corpus. Pre-tokens are merged with :mod:`basketweave.llm.rank_queue`, so a run of
a million letters costs about as much per byte as a single word.
"""

import base64
import struct
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from basketweave.llm.batches import limit_arrow_batch_size, encode_utf8
from basketweave.llm.frames import with_struct_fields
from basketweave.llm.pretokens import split_texts
from basketweave.llm.rank_queue import RankQueue, merge_bytes

# Pre-tokenization pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches the token ids of up to this many short pre-tokens (about 100 MB).
_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHED_PRETOKEN_LENGTH = 32
_UNKNOWN_ID = struct.pack("<i", -1)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a driver-local ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. The ids are
    an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary value.

    Null or empty text yields no tokens. Among pairs of equal rank, the leftmost merges first. Rows
    are independent, so duplicates, null ids and empty inputs need no special handling. Existing
    columns with the output names are overwritten; all others are preserved.
    """
    encoder = _make_encoder(docs.sparkSession, ranks, pattern, packed)

    @arrow_udf(_token_ids_schema(packed))
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _as_struct(encoder(texts))

    return with_struct_fields(docs, encode_udf(encode_utf8("text")))


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode array or packed ``token_ids`` from :func:`encode` into a ``decoded`` column.

    The output is binary because a partial token sequence may not be valid UTF-8. Null ``token_ids``
    decode to empty bytes; a sequence with a null, unknown or truncated id decodes to null. An
    existing ``decoded`` column is overwritten; all others are preserved.
    """
    decoder = _make_decoder(df.sparkSession, ranks)
    return df.withColumn("decoded", arrow_udf(decoder, "BINARY")("token_ids"))


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to use one Python worker per task instead of two."""
    spark = docs.sparkSession
    encoder = _make_encoder(spark, ranks, pattern, packed)
    decoder = _make_decoder(spark, ranks)

    @arrow_udf(f"{_token_ids_schema(packed)}, decoded BINARY")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoded = encoder(texts)
        return _as_struct(encoded | {"decoded": decoder(encoded["token_ids"])})

    return with_struct_fields(docs, round_trip_udf(encode_utf8("text")))


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str, packed: bool
) -> Callable[[pa.Array], dict[str, pa.Array]]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    limit_arrow_batch_size(spark)
    # Each worker keeps its own copy of a broadcast value, so a cache stored there outlives a task.
    broadcast_state = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        if "memo" not in broadcast_state.value:
            broadcast_state.value["memo"] = _PretokenCache(
                broadcast_state.value["ranks"]
            )
        lookup_ids = broadcast_state.value["memo"].__getitem__
        ids = [
            b"".join(map(lookup_ids, pretokens))
            for pretokens in split_texts(texts, pattern)
        ]
        return {
            "token_ids": (
                pa.array(ids, pa.binary()) if packed else _unpack_token_ids(ids)
            ),
            "n_tokens": pa.array([len(sequence) // 4 for sequence in ids], pa.int64()),
        }

    return encode_batch


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    limit_arrow_batch_size(spark)
    token_by_id = {rank: token for token, rank in ranks.items()}
    # The last entry is a null sentinel for all out-of-range ids.
    unknown_id = max(token_by_id) + 1
    vocab = pa.array(
        [token_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocab)

    def decode_batch(sequences: pa.Array) -> pa.Array:
        if not pa.types.is_list(sequences.type):
            packed = sequences.fill_null(b"").to_pylist()
            sequences = _unpack_token_ids(
                [_UNKNOWN_ID if len(ids) % 4 else ids for ids in packed]
            )
        ids = sequences.flatten().fill_null(-1).to_numpy()
        tokens = broadcast_vocab.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(_to_list_array(lengths, tokens), b"")

    return decode_batch


def _token_ids_schema(packed: bool) -> str:
    return f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens LONG"


def _as_struct(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class _PretokenCache(dict):
    """Cache of packed token ids by pre-token, computed on first lookup.

    When full, it evicts the newest quarter of its entries, since common pre-tokens appear early.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        token_id = self._ranks.get(raw)
        ids = (
            merge_bytes(raw, self._ranks, self._queue)
            if token_id is None
            else [token_id]
        )
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_PRETOKEN_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                for _ in range(_MAX_CACHE_ENTRIES // 4):
                    self.popitem()
            self[piece] = packed
        return packed


def _unpack_token_ids(sequences: list[bytes]) -> pa.ListArray:
    ids = pa.array(np.frombuffer(b"".join(sequences), "<i4"))
    return _to_list_array([len(sequence) // 4 for sequence in sequences], ids)


def _to_list_array(lengths: np.ndarray | list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
