from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.bwt import build_lcp_array, build_suffix_array
from basketweave.llm.suffix_dedup import dedup_bytes
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_overlapping_sequences,
    generate_words,
    find_contiguous_spans,
    untouched,
    add_conflicting_columns,
)


def brute_force_suffix_dedup(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        starts = {
            i for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1
        }
        removed_indices = {
            i
            for span in find_contiguous_spans(starts)
            for i in range(span["start"], span["stop"] + length - 1)
        }
        yield len(text), find_contiguous_spans(removed_indices), bytes(
            b for i, b in enumerate(text) if i not in removed_indices
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255, 256]), min_size=1, max_size=60),
    st.integers(1, 20),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 2**19), (200, 900), (12, 200), (1, 2**19)]
)
def test_matches_brute_force(spark, length, shard_bytes):
    sequences = generate_overlapping_sequences(
        length, 60, lambda rng: rng.choice("ab \u00e9\0"), 3 * length
    )
    long_text = " ".join(generate_words(7, 7000))
    shared = " ".join(generate_words(8, length // 4))
    texts = [
        *EDGE_CASE_TEXTS,
        *map("".join, sequences),
        "q" * length,
        "z" * (length + 1),
        "xy" * 9000,
    ]
    texts += [long_text, f"shifted {long_text[15_000:34_000]}"]
    texts += [f"{i * 7919} {shared} {i * 104_729}" for i in range(40)]
    docs_df = add_conflicting_columns(documents(spark, texts))
    rows_by_id = collect_by_id(dedup_bytes(docs_df, length, shard_bytes))
    for doc_id, expected in enumerate(brute_force_suffix_dedup(texts, length)):
        row = rows_by_id[doc_id]
        assert (row["n_bytes"], row["removed"], row["kept"]) == expected
        assert untouched(row, replaced=["kept"])


def test_matches_respect_document_boundaries_and_include_duplicate_rows(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "wxyz"),
        (4, "wxyz"),
        (4, "1234"),
    ]
    deduped_df = dedup_bytes(documents(spark, [*rows, (None, "abcd")]), min_length=4)
    expected = [b"abcd", b"efgh", b"cdef", b"", b"", b"1234", b"abcd"]
    assert [
        value for _, value in collect_sorted_rows(deduped_df, "doc_id", "kept")
    ] == expected


def test_empty_input(spark):
    assert dedup_bytes(documents(spark, [])).collect() == []
