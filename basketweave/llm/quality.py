"""Quality filtering with risk-controlled thresholds, using only built-in Spark functions.

Text metrics are computed in one pass without a shuffle. Two fixed rules reject texts that are short
or mostly repetition. For the rest, :mod:`basketweave.llm.risk` calibrates cutoffs per stratum on
the labelled documents to bound the false rejection rate in every stratum.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.frames import (
    record,
    checkpoint_phase,
    variant,
    with_struct_fields,
    exclude_documents,
)
from basketweave.llm.risk import Rule, certify_policies
from basketweave.llm.text import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    index_range,
    words,
)
from basketweave.staging import join_staged_table, stage

BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (1.0, 0.5, 0.25, 0.1)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.3, 0.15)),
    Rule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0.45, 0.4, 0.3, 0.2)
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0.8, 0.6, 0.4, 0.2)),
    # Factor by which the mean word length is above or below the 5.5 characters of typical prose.
    Rule(
        "word_length",
        "exp(abs(ln(try_divide(word_chars, n_words) / 5.5)))",
        (3, 2.2, 1.8, 1.5),
    ),
)

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityAssessment:
    """The result of :func:`assess_quality`."""

    docs: DataFrame
    # One row per document: doc_id, its metrics, base_failed, failed_rules and kept.
    verdicts: DataFrame
    # One row per stratum that has certified cutoffs, with the supporting statistics.
    policies: DataFrame

    def kept(self) -> DataFrame:
        """Return the documents that were not rejected, with all their columns."""
        return exclude_documents(self.docs, self.verdicts.where("NOT kept"))


def measures(text: Column | str) -> Column:
    """Return a struct of quality metrics for the full text; all are 0 for null or empty text.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of any of ``#*$%&|<>``.
    - ``n_capitals``: upper-case letters.
    - ``n_lines``: lines that contain a word.
    - ``n_dup_lines``: those lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = null_to_empty(text)

    def compute_metrics(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        fields = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return record(**{name: count.cast("long") for name, count in fields.items()})

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(record(words=words(text), lines=nonblank_lines), compute_metrics)


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    tolerance: float = 0.05,
    confidence: float = 0.95,
) -> QualityAssessment:
    """Assess each row of ``docs``, given ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    With probability ``confidence``, the ``rules`` reject at most a fraction ``tolerance`` of the
    good documents that pass the base rules, in all strata simultaneously, provided the labelled
    documents are a random sample. Only the base rules apply to a stratum with too few labels for
    that guarantee.

    Null and empty texts fail the base rules, and a score equal to its cutoff passes. Rows with a
    null stratum form their own group. Null labels are ignored, and rows with a null id are assessed
    but treated as unlabelled. Duplicate rows each get a verdict. Duplicate texts count as one
    observation, which is good if any copy is labelled good. Texts are not truncated, other columns
    are ignored, and empty ``docs`` produce no rows.
    """
    # Wrap the stratum in an array to make the join key null-safe.
    keys = ["doc_id", variant(), array(stratum).alias("stratum")]
    texts = docs.select(*keys, xxhash64("text").alias("content"), "text")
    metrics = checkpoint_phase(with_struct_fields(texts, measures("text")).drop("text"))
    metrics = metrics.withColumn("base_failed", expr(BASE_REJECT_CONDITION))

    valid_labels = labels.selectExpr("doc_id", "int(quality) = 1 AS good").dropna()
    labelled = metrics.where("NOT base_failed").join(valid_labels, "doc_id")
    holdout = labelled.groupBy(metrics.drop("doc_id").columns).agg(
        F.max("good").alias("good")
    )
    policies = stage(certify_policies(holdout, rules, tolerance, confidence))

    cutoffs = col("cutoffs")
    failed = (when(expr(rule.score) > cutoffs[rule.name], rule.name) for rule in rules)
    verdicts = (
        join_staged_table(
            metrics, policies.select("stratum", "cutoffs"), ["stratum"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("stratum", "content", "cutoffs")
    )
    return QualityAssessment(
        docs, verdicts, policies.df.withColumn("stratum", col("stratum")[0])
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent in O(n log n) time for any text length. All n-grams are
    first sorted as integers that pack a 32-bit hash and a 32-bit position. Only the few that share
    a hash are sorted again by their text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [tokens[pos + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(items: Column) -> Column:
            def is_duplicate(x: Column, i: Column) -> Column:
                return (key(x) == key(get(items, i - 1))) | (
                    key(x) == key(get(items, i + 1))
                )

            return F.filter(items, is_duplicate)

        return bind_once(sort_array(entries), filter_sorted)

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(2**32 - 1).cast("int")
        return record(text=concat_ws(" ", *get_ngram(pos)), at=pos)

    starts = index_range(lit(0), size(tokens) - (_REPEAT_WINDOW - 1))
    codes = transform(
        starts, lambda i: shiftleft(xxhash64(*get_ngram(i)), 32).bitwiseOR(i)
    )
    candidates = find_duplicates(codes, lambda code: shiftright(code, 32))
    dup_starts = find_duplicates(
        transform(candidates, decode_ngram), lambda x: x["text"]
    )["at"]
    positions = flatten(
        transform(dup_starts, lambda i: index_range(i, i + _REPEAT_WINDOW))
    )
    return size(array_distinct(positions))
