import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import bpe
from basketweave.llm.pretokens import split_texts
from basketweave.llm.queries import load_vocabulary
from basketweave.llm.rank_queue import RankQueue, merge_bytes
from basketweave.sources.tables import create_literal_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    untouched,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return load_vocabulary()


def brute_force_bpe_encode(pretoken, ranks):
    parts = [bytes([byte]) for byte in pretoken]
    while pairs := [
        (ranks[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merge_matches_brute_force_even_when_longer_tokens_rank_first(tokens, pretoken):
    ranks = {
        token.encode(): 97 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    token_ids = merge_bytes(pretoken.encode(), ranks, RankQueue(97 * len(ranks)))
    assert token_ids == brute_force_bpe_encode(pretoken.encode(), ranks)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    characters = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matches = split_texts(pa.array(list(characters)).cast(pa.binary()), pattern)
    assert set("".join(map("".join, matches))) == set(
        reference.decode(reference.encode_ordinary(characters))
    )


def test_invalid_utf8_bytes_split_as_replacement_characters():
    # Deliberately corrupted for the test.
    texts = pa.array([b"a\xffb", b"\xffb" + "\u0558".encode()])
    pretokens = list(split_texts(texts, bpe.SPLIT_PATTERN))
    assert pretokens == [["a", "\ufffd", "b"], ["\ufffd", "b", "\u0558"]]


@pytest.mark.parametrize("packed", [False, True])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, packed):
    rng = random.Random(2)
    alphabet = "ab 'sdl\n\t\r19.\x1c\x85\u00a0\u00e9\u0301\u2003\u4e2d\u0663\U0001f35c"
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  <|endoftext|> they'll   go\n\n",
        "a" * 3000,
        " " * 3000 + "x",
    ]
    texts += ["".join(rng.choices(alphabet, k=200)) for _ in range(40)]
    texts += [
        "".join(rng.choices(alphabet + "\u0558\U00011de0", k=200)) for _ in range(40)
    ]
    texts.append("\u0558's \U000323b0'll 1\U00011de0'd")
    texts.append("".join(rng.choices("etaoinshr", k=100_000)))
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    docs = add_conflicting_columns(documents(spark, texts))
    result_df = bpe.decode(bpe.encode(docs, ranks, packed=packed), ranks)
    assert get_physical_plan(result_df).count("token_ids(") == 1
    for doc_id, row in collect_by_id(result_df).items():
        text = texts[doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["decoded"]) == (len(ids), text.encode())
        assert untouched(row, replaced=["token_ids"])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, ranks):
    docs = documents(spark, [(1, "the"), (1, "the"), (None, "the")])
    result_df = bpe.round_trip(docs, ranks)
    assert get_physical_plan(result_df).count("token_ids(") == 1
    assert (
        collect_sorted_rows(result_df, "token_ids", "n_tokens", "decoded")
        == [((ranks[b"the"],), 1, b"the")] * 3
    )
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = enumerate([None, [], [ranks[b"a"]], [-1], [len(ranks)], [10**9], [None]])
    tokens_df = create_literal_df(
        spark, list(rows), "doc_id LONG, token_ids ARRAY<INT>"
    )
    decoded = [
        value
        for _, value in collect_sorted_rows(
            bpe.decode(tokens_df, ranks), "doc_id", "decoded"
        )
    ]
    assert decoded == [b"", b"", b"a", None, None, None, None]


def test_truncated_packed_ids_decode_to_null_without_affecting_other_rows(spark, ranks):
    packed_id = struct.pack("<I", ranks[b"the"])
    # Deliberately truncated for the test.
    rows = enumerate(
        [packed_id[:1], packed_id, packed_id + packed_id[:3], None, packed_id]
    )
    tokens_df = create_literal_df(
        spark, list(rows), "doc_id LONG, token_ids BINARY"
    ).coalesce(1)
    decoded = [
        value
        for _, value in collect_sorted_rows(
            bpe.decode(tokens_df, ranks), "doc_id", "decoded"
        )
    ]
    assert decoded == [None, b"the", None, b"", b"the"]


def test_rejects_vocabulary_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, ["a"]), {b"a": 0})
