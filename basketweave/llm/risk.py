"""Calibrate cutoffs with a certified false rejection rate, using only built-in Spark functions.

Implements Learn then Test (Angelopoulos et al., 2021). A *policy* assigns each rule one of its
cutoffs or disables it. The policies are fixed before any label is read, so all labelled rows
form a holdout set. Each policy is tested in each stratum with an exact binomial test, which is
equivalent to checking that the Clopper-Pearson upper bound of its false rejection rate is within
the tolerance. A weighted Bonferroni correction controls the family-wise error rate, so any
certified policy can be selected afterwards.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    exp,
    explode,
    expr,
    get,
    lit,
    log,
    row_number,
    when,
    zip_with,
)

from basketweave.llm.frames import record
from basketweave.llm.text import index_range
from basketweave.staging import checkpoint_reliably


@dataclass(frozen=True)
class Rule:
    """Rejects rows whose ``score``, an SQL expression, is above a cutoff; a null score passes."""

    name: str
    score: str
    cutoffs: tuple[float, ...]

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for ``level``: 1 is the most lenient, and 0 (disabled) gives null."""
        return get(lit(sorted(map(float, self.cutoffs), reverse=True)), level - 1)

    def levels_passed(self) -> Column:
        """Return the strictest level that a row passes."""
        passes = (
            when(expr(self.score) > cutoff, 0).otherwise(1) for cutoff in self.cutoffs
        )
        return sum(passes, lit(0))


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes``, computing the terms in log space."""
    log_p0 = trials * math.log1p(-rate)

    def add_term(acc: Column, i: Column) -> Column:
        log_pmf = acc["term"] + log((trials - i + 1) / i * (rate / (1 - rate)))
        return record(term=log_pmf, total=acc["total"] + exp(log_pmf))

    initial = record(term=log_p0, total=exp(log_p0))
    return aggregate(index_range(lit(1), successes + 1), initial, add_term)["total"]


def certify_policies(
    holdout: DataFrame, rules: Sequence[Rule], tolerance: float, confidence: float
) -> DataFrame:
    """Select the best certified policy per ``stratum`` from rows with a boolean ``good`` label.

    With probability ``confidence``, the returned policies reject at most a fraction ``tolerance``
    of good rows in every stratum. The best policy maximises the gain: bad rows rejected minus good
    rows rejected. Ties go to fewer rules, then to more lenient cutoffs. A stratum is omitted if it
    has too few labels to certify a policy with a positive gain.

    The result has a ``cutoffs`` struct with one field per rule (null if disabled) and supporting
    statistics: ``n_good``, ``n_bad``, ``good_rejected``, ``bad_rejected`` and ``p_value``.
    """
    if not (rules and 0 < tolerance < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "needs a rule, a tolerance in (0, 1) and a confidence in (0.5, 1)"
        )
    passed = array(*(rule.levels_passed() for rule in rules)).alias("passed")
    label_counts = checkpoint_reliably(
        holdout.groupBy("stratum", passed).agg(
            expr("count_if(good) AS good"), expr("count_if(NOT good) AS bad")
        )
    )
    n_strata = max(1, label_counts.select("stratum").distinct().count())

    # Encode each policy as a mixed-radix integer whose digits are the rule levels.
    bases = [len(rule.cutoffs) + 1 for rule in rules]
    levels = [
        expr(f"int(policy div {math.prod(bases[:i])} % {base})")
        for i, base in enumerate(bases)
    ]
    rejects = array_contains(
        zip_with(array(*levels), "passed", lambda a, b: a > b), True
    )
    stats = (
        label_counts.withColumn(
            "policy", explode(index_range(lit(1), lit(math.prod(bases))))
        )
        .withColumn("rejects", rejects)
        .groupBy("stratum", "policy")
        .agg(
            expr("sum(good) AS n_good"),
            expr("sum(bad) AS n_bad"),
            expr("sum(if(rejects, good, 0)) AS good_rejected"),
            expr("sum(if(rejects, bad, 0)) AS bad_rejected"),
        )
    )

    # Split the error budget evenly by active rule count, so simple policies need few labels.
    n_active = sum((level > 0).cast("int") for level in levels)
    counts_by_size = Counter(
        sum(map(bool, policy)) for policy in product(*map(range, bases))
    )
    n_same_size = lit([counts_by_size[size] for size in range(len(rules) + 1)])[
        n_active
    ]
    alpha = (1 - confidence) / (n_strata * len(rules)) / n_same_size

    gain = expr("bad_rejected - good_rejected")
    # At or above the expected count, the CDF is at least 0.5 and need not be computed.
    candidates = stats.where(
        (gain > 0) & (col("good_rejected") < col("n_good") * tolerance)
    )
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), tolerance)
    certified = candidates.withColumn("p_value", p_value).where(col("p_value") <= alpha)

    window = Window.partitionBy("stratum").orderBy(
        gain.desc(), n_active, sum(levels), "policy"
    )
    best = certified.withColumn("place", row_number().over(window)).where("place = 1")
    cutoffs = {
        rule.name: rule.cutoff(level) for rule, level in zip(rules, levels, strict=True)
    }
    return best.withColumn("cutoffs", record(**cutoffs)).drop("policy", "place")
