"""Small test corpora. All texts are synthetic."""

import random

from basketweave.sources.tables import create_literal_df

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "variant",
        "start",
        "stop",
        "spans",
        "high",
        "low",
        "first",
        "count",
        "key",
        "shard",
    ),
    *(
        "size",
        "n_words",
        "n_removed",
        "kept",
        "score",
        "fingerprint",
        "stratum",
        "quality",
    ),
    *("token_ids", "weight", "take", "a.b", "with space"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "caf\u00e9 \U0001f35c\u00a0x\x00y \u2028 z",
    "\n\n\n\n",
]


def documents(spark, texts):
    """Create a DataFrame from texts (with ids starting at 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id LONG, text STRING")


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def untouched(row, replaced=()):
    """Return whether all conflicting columns except those in ``replaced`` are unchanged."""
    return all(
        row[name] == "mine" for name in CONFLICTING_COLUMNS if name not in replaced
    )


def collect_by_id(df, id_col="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_words(seed, count, vocabulary=5000):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):04}" for _ in range(count)]


def generate_overlapping_sequences(seed, count, make_item, longest=40):
    """Generate sequences that mix new ``make_item(rng)`` items with slices of earlier content."""
    rng, sequences = random.Random(seed), []
    for _ in range(count):
        sequence = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*sequences, sequence])
            if source and rng.random() < 0.6:
                start = rng.randrange(len(source))
                sequence += source[start : start + rng.randint(1, longest)]
            else:
                sequence += [make_item(rng) for _ in range(rng.randint(1, longest))]
        sequences.append(sequence)
    rng.shuffle(sequences)
    return sequences


def find_contiguous_spans(positions):
    """Return the maximal half-open spans of consecutive integers in a set."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(starts, stops, strict=True)
    ]
