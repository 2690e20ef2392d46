"""DataFrame operators that derive itemsets, pairs, rules and graphs from baskets."""
