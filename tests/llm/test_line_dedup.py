import pytest

from basketweave.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import collect_sorted_rows, assert_scalable_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_overlapping_sequences,
    find_contiguous_spans,
    untouched,
    add_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("scalable_steps")


def brute_force_line_dedup(texts, window):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(nonblank_lines) - window + 1):
            line_indices, content = zip(
                *nonblank_lines[start : start + window], strict=True
            )
            if content in seen:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield text and deduped_text, len(lines), len(
            removed_indices
        ), find_contiguous_spans(removed_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, window):
    def generate_line(rng):
        return rng.choice(["", " \r", "x", " x\r", f"line {rng.randrange(10**6)}"])

    texts = [
        *EDGE_CASE_TEXTS,
        *map(
            "\n".join, generate_overlapping_sequences(6, 60, generate_line, longest=8)
        ),
    ]
    texts += [
        "\n".join(str(i % 20_000) for i in range(50_000)),
        *["same\nthree\nlines"] * 30,
    ]
    rows_by_id = collect_by_id(
        dedup_lines(add_conflicting_columns(documents(spark, texts)), window)
    )
    for doc_id, expected in enumerate(brute_force_line_dedup(texts, window)):
        row = rows_by_id[doc_id]
        assert (
            row["text"],
            row["n_lines"],
            row["n_removed"],
            row["removed"],
        ) == expected
        assert untouched(row, replaced=["n_removed"])


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "e\na\nb\nc"),
        (None, "a\nb\nc"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (3, "a\nb\nc\n \n"), (4, ""), (5, None)])
    )
    deduped_df = assert_scalable_plan(drop_repeated_lines(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert all(map(untouched, deduped_df.collect()))
    expected = [*rows[:2], (2, "d"), (2, "e"), (4, ""), (5, None), rows[-1]]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
