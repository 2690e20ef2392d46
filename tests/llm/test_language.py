import math
import random
from collections import Counter

import numpy as np
import pytest

from basketweave.llm import batches
from basketweave.llm.language import NGrams, predict_language, train_language_model
from basketweave.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    untouched,
    add_conflicting_columns,
)

EXAMPLES = [
    ("en", "The cat and the dog, 12 times"),
    ("en", "with the other"),
    ("en", "with the other"),
    ("de", "Der Hund und die Katze \u00fcben"),
    ("el", "\u03b7 \u03b3\u03ac\u03c4\u03b1"),
]


def make_examples_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "lang STRING, text STRING")
    )


def ngrams(text):
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = f" {' '.join(letters.split())} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def brute_force(text):
    """Return the predicted language and its probability using naive Bayes without feature hashing."""
    log_joint = {}
    for lang, n_examples in Counter(lang for lang, _ in EXAMPLES).items():
        counts = Counter(
            g for label, example in EXAMPLES if label == lang for g in ngrams(example)
        )
        total = counts.total() + 0.1 * 2**18
        log_likelihood = sum(
            math.log((counts[gram] + 0.1) / total) for gram in ngrams(text)
        )
        log_joint[lang] = math.log(n_examples) + log_likelihood
    best_lang = max(log_joint, key=log_joint.get)
    return best_lang, 1 / sum(
        math.exp(value - log_joint[best_lang]) for value in log_joint.values()
    )


def test_matches_reference_naive_bayes(spark):
    invalid_examples = [(None, "the"), ("xx", None), ("xx", "123 \u2026"), ("en", "")]
    model = train_language_model(make_examples_df(spark, EXAMPLES + invalid_examples))
    assert model.languages == ["de", "el", "en"]
    # The last text switches language after a long prefix.
    texts = ["THE", "und", "d", "a e", "\u0393\u0386", "\u4e2d"]
    texts.append("the " * 5000 + "und die " * 20_000)
    rows_by_id = collect_by_id(
        predict_language(add_conflicting_columns(documents(spark, texts)), model)
    )
    for doc_id, (lang, score) in enumerate(map(brute_force, texts)):
        row = rows_by_id[doc_id]
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(score, rel=1e-4),
        )
        assert untouched(row, replaced=["score"])


def test_handles_ties_duplicate_rows_and_texts_without_letters(spark):
    model = train_language_model(
        make_examples_df(spark, [("b", "same"), ("a", "same")])
    )
    rows = [
        None,
        "",
        "12 \u2026 \U0001f35c\u00b2",
        (3, "same"),
        (3, "same"),
        (None, "same"),
    ]
    actual = collect_sorted_rows(
        predict_language(documents(spark, rows), model), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        *((i, "und", 0) for i in range(3)),
        *((i, "a", 0.5) for i in (3, 3, None)),
    ]


@pytest.mark.parametrize("longest", [1, 3, 6])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, longest):
    rng = random.Random(longest)
    texts = [
        "".join(rng.choices("aB\u03a3\u0130\u2026 1\n", k=length))
        for length in range(200)
    ]

    def count_ngrams():
        return [
            np.bincount(*NGrams(longest, 10).count(text.encode())).tolist()
            for text in texts
        ]

    unchunked_counts = count_ngrams()
    monkeypatch.setattr(batches, "_STRETCH_BYTES", 2)
    assert count_ngrams() == unchunked_counts


def test_trains_on_every_chunk_of_long_example(spark):
    model = train_language_model(
        make_examples_df(spark, [("en", "a " * 300_000 + "b")]),
        longest=1,
        smoothing=1e-9,
    )
    log_prob_b, log_prob_a, _ = np.sort(model.log_probabilities[:, 0])[-3:]
    assert math.exp(log_prob_a - log_prob_b) == pytest.approx(300_000, rel=1e-4)


def test_model_size_is_bounded_with_many_languages(spark):
    model = train_language_model(
        make_examples_df(spark, [(f"l{i}", chr(0x4E00 + i) * 9) for i in range(300)])
    )
    assert model.log_probabilities.size <= 2**23
    assert model.predict([chr(0x4E07).encode() * 5])[0].tolist() == ["l7"]


def test_empty_input(spark):
    model = train_language_model(make_examples_df(spark, []))
    assert collect_sorted_rows(
        predict_language(documents(spark, ["text"]), model), "lang_pred"
    ) == [("und",)]
    assert predict_language(documents(spark, []), model).collect() == []
