import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketweave.llm import batches
from basketweave.llm.bit_slices import find_hamming_pairs
from basketweave.llm.simhash import (
    _simhash,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    untouched,
    add_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def compute_hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def brute_force_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng, fingerprints = random.Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < count:
        n_flips = rng.choice([1, 1, 2, 2, 3, 30])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), n_flips))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return [to_signed_int64(bits) for bits in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_finds_hamming_pairs_within_each_range(radius):
    fingerprints = generate_clustered_fingerprints(
        radius, 290
    ) + generate_clustered_fingerprints(radius, 10)
    stops = [1] + [64] * 63 + [300] * 236
    expected = [
        (i, j)
        for i, stop in enumerate(stops)
        for j in range(i + 1, stop)
        if compute_hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    actual = find_hamming_pairs(np.array(fingerprints), np.array(stops), radius)
    assert sorted(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize("radius, bucket_rows", [(2, 4096), (2, 6), (3, 40)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_rows
):
    fingerprints = generate_clustered_fingerprints(3, 300)
    df = create_literal_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint LONG"
    )
    edges = collect_sorted_rows(link_fingerprints(df, radius, bucket_rows))
    expected_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if compute_hamming_distance(*pair) <= radius
    )
    assert brute_force_connected_components(
        fingerprints, edges
    ) == brute_force_connected_components(fingerprints, expected_edges)


def test_connected_components_of_near_duplicates_and_edge_cases(spark):
    rng, words, texts = (
        random.Random(4),
        generate_words(4, 400),
        [*EDGE_CASE_TEXTS, "ONE", "\u00c9", "\u00e9"],
    )
    for step in range(40):
        words[rng.randrange(400)] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [texts[-1].upper().replace(" ", "\t\n")] * 20 + [
        " ".join(generate_words(5, 20_000))
    ]
    fingerprints = [brute_force_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if compute_hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = brute_force_connected_components(ids, edges)
    assert any(
        compute_hamming_distance(fingerprints[i], fingerprints[component_ids[i]]) > 2
        for i in ids
    )

    docs_df = add_conflicting_columns(
        documents(spark, [*texts, (3, texts[3]), (None, "one")])
    )
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == sorted(
        (i, fingerprints[i], component_ids[i]) for i in [*ids, 3]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (2, "other"),
        (7, None),
        (8, ""),
    ]
    docs_df = add_conflicting_columns(documents(spark, [*rows, (None, "x")]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, "A  b c"),
        (2, "other"),
        (7, None),
        (None, "x"),
    ]
    assert all(map(untouched, deduped_df.collect()))


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("stretch_bytes", [1, 4, 30])
def test_shingles_span_chunk_boundaries(monkeypatch, stretch_bytes):
    monkeypatch.setattr(batches, "_STRETCH_BYTES", stretch_bytes)
    rng = random.Random(stretch_bytes)
    for length in [*range(12)] * 20 + [*range(200)]:
        text = "".join(rng.choices("aB\u00c9\u00a0\x1c  \n\x0b", k=length))
        assert _simhash(text.encode(), 3) == brute_force_fingerprint(text)
