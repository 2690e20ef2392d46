import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from basketweave import chunked, two_pass
from basketweave.operators.son import local_thresholds
from tests.helpers import (
    brute_force_supports,
    make_baskets,
    generate_basket_contents,
    collect_sorted_rows,
    collect_supports,
)


@pytest.mark.parametrize("chunks", [1, 3])
def test_both_passes_match_brute_force(spark, either_limits, chunks):
    contents = generate_basket_contents(seed=14)
    min_support = 9
    locally_frequent = Counter()
    for chunk_id in range(chunks):
        chunk_contents = {
            key: items
            for key, items in contents.items()
            if int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % chunks == chunk_id
        }
        local_min_support = -(-min_support * len(chunk_contents) // len(contents))
        locally_frequent.update(
            brute_force_supports(chunk_contents, local_min_support).keys()
        )

    supports = brute_force_supports(contents)
    candidates = two_pass(
        chunked(make_baskets(spark, contents), chunks, "basket"), min_support
    )
    assert collect_sorted_rows(candidates) == sorted(
        (s, count, supports[s], supports[s] >= min_support)
        for s, count in locally_frequent.items()
    )
    assert collect_supports(candidates.where("frequent")) == brute_force_supports(
        contents, min_support
    )


def test_local_thresholds_are_exact(spark):
    # In floating point, 25 * (7 / 25) is slightly above 7. In the second case, the multiplication overflows 64 bits.
    baskets = make_baskets(spark, {str(basket_id): "a" for basket_id in range(25)})
    baskets = baskets.labelled("chunk_id", expr("if(int(basket) < 7, 0, 1)"))
    assert collect_sorted_rows(local_thresholds(baskets, 25).df) == [
        (0, 7, 7),
        (1, 18, 18),
    ]
    large_thresholds_df = local_thresholds(baskets, 25 * 10**17 + 1).df
    assert collect_sorted_rows(large_thresholds_df, "min_support") == [
        (7 * 10**17 + 1,),
        (18 * 10**17 + 1,),
    ]
