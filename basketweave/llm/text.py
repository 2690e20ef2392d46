"""Column expressions for words, windows and spans."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from basketweave.llm.frames import record

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spans are zero-based, half-open intervals: [start, stop).
SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline it into a lambda, where it is evaluated once per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split text into words with trailing whitespace; the first also keeps leading whitespace."""
    return regexp_extract_all(
        null_to_empty(text),
        lit(f"(?:^{WHITESPACE_PATTERN}++)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        0,
    )


def index_range(start: Column, stop: Column, step: int = 1) -> Column:
    """Return the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    empty = array().cast("ARRAY<INT>")
    return when(start < stop, sequence(start, stop - 1, lit(step))).otherwise(empty)


def merge_spans(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``stop`` intervals into sorted ``spans`` per group.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """
    endpoints = df.groupBy(*group_cols).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("stop")).alias("stops"),
    )
    starts = col("starts")
    stops = col("stops")
    true_lit = lit(True)
    merged_starts = F.filter(
        starts, lambda pos, i: coalesce(pos > get(stops, i - 1), true_lit)
    )
    merged_stops = F.filter(
        stops, lambda pos, i: coalesce(pos < get(starts, i + 1), true_lit)
    )
    spans = zip_with(
        merged_starts, merged_stops, lambda start, stop: record(start=start, stop=stop)
    )
    return endpoints.select(*group_cols, spans.cast(SPANS_TYPE).alias("spans"))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["stop"] - span["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted ``spans`` within ``[0, length)``."""
    return zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(length)),
        lambda start, stop: record(start=start, stop=stop),
    )


def slice_by_span(items: Column, span: Column) -> Column:
    """Return the array elements in ``span``.

    Avoids ``slice``, which would copy the whole array on each call inside a lambda.
    """
    indices = index_range(span["start"], span["stop"])
    return bind_once(items, lambda arr: transform(indices, lambda i: arr[i]))


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by the sorted ``spans``."""
    return bind_once(
        items,
        lambda arr: flatten(
            transform(
                complement_spans(spans, size(arr)), lambda gap: slice_by_span(arr, gap)
            )
        ),
    )
