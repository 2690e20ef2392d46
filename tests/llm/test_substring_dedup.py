import re

import pytest

from basketweave.llm.substring_dedup import dedup_passages, difference_cover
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


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(texts, window):
    seen = set()
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        seen.update(ngrams)
        yield len(words), find_contiguous_spans(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, texts, window):
    rows_by_id = collect_by_id(
        dedup_passages(add_conflicting_columns(documents(spark, texts)), window)
    )
    for doc_id, expected in enumerate(brute_force_substring_dedup(texts, window)):
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["removed"], words_of(row["text"])) == expected
        assert row["n_removed"] == row["n_words"] - len(expected[2])
        assert row["n_removed"] or row["text"] == texts[doc_id]
        assert untouched(row, replaced=["n_words", "n_removed"])


@pytest.mark.parametrize("period, size", [(1, 1), (7, 3), (21, 5)])
def test_difference_cover_covers_every_shift(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((offset + shift) % period in cover for offset in cover)
        for shift in range(period)
    )


@pytest.mark.parametrize("window, vocabulary", [(50, 1000), (14, 2), (6, 3), (1, 400)])
def test_matches_brute_force(spark, window, vocabulary):
    sequences = generate_overlapping_sequences(
        window, 80, lambda rng: f"w{rng.randrange(vocabulary)}", 3 * window
    )
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_TEXTS, *map(" ".join, sequences), "x " * 300, "x\n" * 70],
        window,
    )


def test_removes_single_window_duplicate_at_every_shift(spark):
    passage = generate_words(1, 50)
    long_text = generate_words(2, 30_000)
    # The first text is one word short, so the anchors first occur before the full passage does.
    texts = [passage[:49], long_text, long_text[7:]]
    for shift in range(22):
        texts += [
            generate_words(100 + shift, shift) + passage,
            generate_words(200 + shift, shift) + passage[1:],
        ]
    assert_matches_brute_force(spark, [" ".join(words) for words in texts], 50)


def test_handles_whitespace_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b a b"),
        (1, "a b a b"),
        (1, "a b c"),
        (2, " x\na\tb  y\n"),
        (None, "a b"),
    ]
    deduped_df = dedup_passages(documents(spark, rows), window=2)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *rows[:3],
        (2, " x\ny\n"),
        rows[4],
    ]


def test_empty_input(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
