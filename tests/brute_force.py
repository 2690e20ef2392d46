"""Brute-force reference implementations of some analyses, using Python sets instead of SQL."""

import hashlib
import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, count

import pyarrow.parquet

from tests.helpers import subsets


def support(items, baskets):
    return sum(basket.issuperset(items) for basket in baskets)


def compute_min_support(baskets, divisor, lower_bound=5):
    return max(lower_bound, math.ceil(len(baskets) / divisor))


def frequent(baskets, min_support):
    supports, level, items = {}, [()], sorted(set().union(*baskets))
    while level:
        candidates = (
            s + (item,) for s in level for item in items if not s or item > s[-1]
        )
        level = {s: n for s in candidates if (n := support(s, baskets)) >= min_support}
        supports |= level
    return supports


def mine_rules(baskets):
    """Return ``(support, confidence)`` keyed by ``(antecedent, consequent)``."""
    supports = frequent(baskets, compute_min_support(baskets, 500))
    candidates = (
        (tuple(i for i in s if i != c), c, n) for s, n in supports.items() for c in s
    )
    return {
        (a, c): (n, n / supports[a])
        for a, c, n in candidates
        if a and 2 * n >= supports[a]
    }


class Shop:
    """Each public method yields the expected rows for the analysis of the same name."""

    def __init__(self, data_dir):
        purchases, products = (
            pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in ("purchases", "products")
        )
        self._purchases = purchases
        self._subclass = {row["product_id"]: row["subclass"] for row in products}
        self._keyed = self._grouped("sold_on", "customer_id")
        self._all = list(self._keyed.values())

    def _grouped(self, *key_cols):
        baskets = defaultdict(set)
        for row in self._purchases:
            if None not in map(row.get, [*key_cols, "product_id"]):
                baskets[tuple(map(row.get, key_cols))].add(row["product_id"])
        return baskets

    def _sold(self, date_filter):
        return [basket for (day, _), basket in self._keyed.items() if date_filter(day)]

    def association_rules(self):
        for (antecedent, consequent), (n, confidence) in mine_rules(self._all).items():
            lift = confidence * len(self._all) / support([consequent], self._all)
            yield ",".join(antecedent), consequent, n, confidence, lift

    def productive_rules(self):
        for antecedent, c, n, confidence, lift in self.association_rules():
            proper_subsets = [(), *subsets(antecedent.split(","))[:-1]]
            baselines = (
                support([*s, c], self._all) / support(s, self._all)
                for s in proper_subsets
            )
            if confidence > max(baselines):
                yield antecedent, c, n, confidence, lift

    def basket_completions(self):
        rules = mine_rules(self._all)
        for key, basket in self._keyed.items():
            scores = defaultdict(float)
            for (a, c), (_, confidence) in rules.items():
                if basket.issuperset(a) and c not in basket:
                    scores[c] = max(scores[c], confidence)
            for rank, c in enumerate(
                sorted(scores, key=lambda c: (-scores[c], c))[:3], start=1
            ):
                yield *key, rank, c, scores[c]

    def rule_holdout_check(self):
        cutoff = date(2024, 2, 1)
        holdout = self._sold(lambda day: day >= cutoff)
        for (a, c), (_, confidence) in mine_rules(
            self._sold(lambda day: day < cutoff)
        ).items():
            matches = support(a, holdout)
            hits = support([*a, c], holdout)
            yield ",".join(a), c, confidence, matches, hits, (
                hits / matches if matches else None
            )

    def store_itemsets(self):
        baskets_by_key = self._grouped("store_code", "sold_on", "customer_id")
        for store in {key[0] for key in baskets_by_key}:
            store_baskets = [
                basket for key, basket in baskets_by_key.items() if key[0] == store
            ]
            for s, n in frequent(
                store_baskets, compute_min_support(store_baskets, 200)
            ).items():
                yield store, ",".join(s), n, len(store_baskets), support(
                    s, baskets_by_key.values()
                )

    def emerging_itemsets(self):
        baskets_by_month = defaultdict(list)
        for (day, _), basket in self._keyed.items():
            baskets_by_month[day.replace(day=1)].append(basket)
        for month, curr in baskets_by_month.items():
            prev = baskets_by_month.get((month - timedelta(1)).replace(day=1))
            for s, n in (
                frequent(curr, compute_min_support(curr, 500)).items() if prev else ()
            ):
                prev_support = support(s, prev)
                if n * len(prev) >= 2 * prev_support * len(curr):
                    growth = (
                        n * len(prev) / (prev_support * len(curr))
                        if prev_support
                        else None
                    )
                    yield month, ",".join(s), n, prev_support, growth

    def taxonomy_itemsets(self):
        parent = {
            f"p:{p}": f"s:{name}"
            for p, name in self._subclass.items()
            if name is not None
        }
        prefixed = [{f"p:{product}" for product in basket} for basket in self._all]
        extended = [
            basket | {parent[item] for item in basket & parent.keys()}
            for basket in prefixed
        ]
        for s, n in frequent(extended, compute_min_support(extended, 200, 8)).items():
            if not any(parent.get(item) in s for item in s):
                yield ",".join(s), len(s), n

    def _pairs(self):
        for a, b in combinations(sorted(set().union(*self._all)), 2):
            yield a, b, *(support(s, self._all) for s in ([a], [b], [a, b]))

    def pair_affinity(self):
        total = len(self._all)
        for a, b, n_a, n_b, n_ab in self._pairs():
            if n_ab >= 5:
                phi = (n_ab * total - n_a * n_b) / math.sqrt(
                    n_a * n_b * (total - n_a) * (total - n_b)
                )
                yield a, b, n_ab, n_ab * total / (n_a * n_b), n_ab / (
                    n_a + n_b - n_ab
                ), phi

    def substitute_products(self):
        for a, b, n_a, n_b, n_ab in self._pairs():
            subclass = self._subclass.get(a)
            expected = n_a * n_b / len(self._all)
            if (
                subclass is not None
                and subclass == self._subclass.get(b)
                and expected >= max(5, 2 * n_ab)
            ):
                yield a, b, subclass, n_ab, expected

    def negative_border(self):
        min_support = compute_min_support(self._all, 100, 8)
        items = set().union(*self._all)
        itemsets = {(), *frequent(self._all, min_support)}
        for s in {
            tuple(sorted({*s, item})) for s in itemsets for item in items
        } - itemsets:
            if itemsets.issuperset(combinations(s, len(s) - 1)):
                yield ",".join(s), len(s), support(s, self._all), min_support - support(
                    s, self._all
                )

    def level_statistics(self):
        itemsets = {(), *frequent(self._all, compute_min_support(self._all, 500))}
        candidates = {(item,) for basket in self._all for item in basket}
        for size in count(1):
            level = [s for s in itemsets if len(s) == size]
            after_pruning = [
                s for s in candidates if itemsets.issuperset(combinations(s, size - 1))
            ]
            yield size, len(candidates), len(after_pruning), len(level)
            if not level:
                return
            unions = (tuple(sorted({*a, *b})) for a, b in combinations(level, 2))
            candidates = {s for s in unions if len(s) == size + 1}

    def threshold_sweep(self):
        for divisor in (100, 250, 500, 1000, 2000):
            min_support = compute_min_support(self._all, divisor)
            itemsets = frequent(self._all, min_support)
            for size in set(map(len, itemsets)):
                level = [s for s in itemsets if len(s) == size]
                num_covered = sum(
                    any(map(basket.issuperset, level)) for basket in self._all
                )
                yield divisor, size, min_support, len(level), num_covered

    def chunk_count_sweep(self):
        min_support = compute_min_support(self._all, 200, 40)
        for num_chunks in (1, 2, 4, 8):
            chunks, candidates = defaultdict(list), set()
            for (day, customer), basket in self._keyed.items():
                digest = hashlib.md5(
                    f"{day:%m/%d/%y}-{customer or ''}".encode()
                ).hexdigest()
                chunks[int(digest[:8], 16) % num_chunks].append(basket)
            for chunk in chunks.values():
                candidates.update(
                    frequent(
                        chunk, math.ceil(min_support * len(chunk) / len(self._all))
                    )
                )
            yield num_chunks, len(candidates), sum(
                support(s, self._all) < min_support for s in candidates
            )

    def approx_support_quantiles(self):
        for size in (1, 2):
            itemsets = {s for basket in self._all for s in subsets(basket, [size])}
            supports = sorted(support(s, self._all) for s in itemsets)
            for per_mille in (500, 900, 990, 999):
                rank = math.ceil(per_mille * len(supports) / 1000)
                yield size, per_mille, len(supports), supports[rank - 1]
