import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from basketweave.llm.quality import assess_quality, measures
from basketweave.llm.risk import Rule, binomial_cdf, certify_policies
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows, assert_scalable_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_overlapping_sequences,
    generate_words,
    untouched,
    add_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("scalable_steps")

DOCUMENTS = "doc_id LONG, text STRING, lang STRING"
LABELS = "doc_id LONG, quality INT"


def brute_force_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


def test_quality_metrics_match_brute_force(spark):
    fragments = ["a ", "B ", "\u00c9\U0001f35c ", "<#> ", "x\n", "\n", "x\r\n", " \n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(
            "".join,
            generate_overlapping_sequences(9, 60, lambda rng: rng.choice(fragments)),
        ),
    ]
    texts += ["a a a", "a a a a", " ".join(generate_words(1, 100_000, vocabulary=60))]
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", measures("text").alias("counts"))
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["counts"] == brute_force_quality_metrics(text or "")


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 10), (3, 10), (10, 10), (40, 1000), (930, 20_000)]
    df = create_literal_df(spark, cases, "k LONG, n LONG")
    for k, n, actual in df.withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_only_certified_cutoffs_are_used(spark):
    def make_stratum(name, good_scores):
        return [(name, True, x) for x in good_scores] + [
            (name, False, x) for x in (2, 3) * 100
        ]

    # Four strata and two policies give a per-test alpha of 0.05 / 8; 0.95 ** 99 is just below it.
    rows = make_stratum("enough", [1] * 99) + make_stratum("too few", [1] * 98)
    # The stricter cutoff rejects 4% of good rows: below the tolerance, but not significantly so.
    rows += make_stratum("unsure", [0] * 480 + [2] * 20) + make_stratum(
        None, [0] * 4800 + [2] * 90
    )
    holdout_df = create_literal_df(spark, rows, "stratum STRING, good BOOLEAN, x INT")
    policies_df = certify_policies(
        holdout_df, [Rule("x", "x", (1, 2))], tolerance=0.05, confidence=0.95
    )
    assert {
        row.stratum: (row.cutoffs.x, row.good_rejected) for row in policies_df.collect()
    } == {
        "enough": (1, 0),
        "unsure": (2, 0),
        None: (1, 90),
    }


def test_rules_are_calibrated_per_stratum(spark):
    def generate_text(seed, suffix=""):
        return " ".join(word + suffix for word in generate_words(seed, 60))

    # Symbols indicate low quality when lang is null but are normal in "code"; "rare" has one label.
    rows = [(i, generate_text(i, "#" * (i % 10 == 0)), None) for i in range(400)]
    rows += [(i, generate_text(i, "#"), "code") for i in range(400, 800)]
    rows += [
        (800, generate_text(800, "#"), "rare"),
        (801, generate_text(801, "#"), None),
        (None, generate_text(802), None),
    ]
    rows += [
        (803, None, None),
        (804, "", "code"),
        (805, "a b c " * 30, None),
        rows[1],
        rows[10],
    ]
    label_rows = [(i, int(i % 10 > 0 or 400 <= i < 800)) for i in range(801)]
    labels_df = create_literal_df(
        spark, [*label_rows, label_rows[1], (801, None), (None, 0)], LABELS
    )
    docs_df = add_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS))

    assessment = assess_quality(docs_df, labels_df)
    assert collect_sorted_rows(
        assessment.policies, "stratum", "n_good", "bad_rejected"
    ) == [(None, 360, 40)]
    rejected_rows = collect_sorted_rows(
        assessment.verdicts.where("NOT kept"), "doc_id", "base_failed", "failed_rules"
    )
    symbol_failures = [
        (i, False, ("symbols",)) for i in sorted([*range(0, 400, 10), 10, 801])
    ]
    assert rejected_rows == symbol_failures + [(i, True, ()) for i in (803, 804, 805)]
    accepted_rows = assert_scalable_plan(assessment.kept()).collect()
    assert len(accepted_rows) == len(rows) - len(rejected_rows) and all(
        map(untouched, accepted_rows)
    )


def test_empty_labels_and_documents(spark):
    docs_df = create_literal_df(
        spark,
        [(1, " ".join(generate_words(1, 50)), "en"), (2, "short", "en")],
        DOCUMENTS,
    )
    labels_df = create_literal_df(spark, [], LABELS)
    assert collect_sorted_rows(assess_quality(docs_df, labels_df).kept(), "doc_id") == [
        (1,)
    ]
    assert assess_quality(docs_df.limit(0), labels_df).verdicts.collect() == []
