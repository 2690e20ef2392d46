"""Common table expressions for the DuckDB reference queries that define each analysis's results.

They favour readability over speed. ``cells`` always holds distinct ``(basket, item)`` rows.
"""

USUAL_THRESHOLD = "greatest(5, ceil(n / 500))"

ITEMSET_COLUMNS = "array_to_string(items, ',') AS itemset, len(items) AS set_size"

PURCHASE_BASKET_ITEMS_CTE = """
cells AS (
    SELECT sold_on || '/' || customer_id AS basket, product_id AS item, sold_on, customer_id,
           strftime(sold_on, '%m/%d/%y') || '-' || coalesce(nullif(customer_id, 0)::VARCHAR, '')
               AS basket_id,
           min(received_at) AS arrived_at
    FROM purchases
    WHERE sold_on IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
total AS (SELECT count(DISTINCT basket) AS n FROM cells)
"""


def build_visit_basket_items_cte(basket_col: str, item_col: str) -> str:
    """Build the ``cells`` and ``total`` CTEs from visits, with users or businesses as baskets."""
    return f"""
cells AS (
    SELECT {basket_col} AS basket, {item_col} AS item, min(received_at) AS arrived_at
    FROM visits
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    GROUP BY ALL
),
total AS (SELECT count(DISTINCT basket) AS n FROM cells)
"""


USER_BASKET_ITEMS_CTE = build_visit_basket_items_cte("user_id", "business_id")
BUSINESS_BASKET_ITEMS_CTE = build_visit_basket_items_cte("business_id", "user_id")

ITEM_COUNTS_CTE = (
    "singles AS (SELECT item, count(*) AS support FROM cells GROUP BY item)"
)

ORDERED_PAIRS_CTE = """
pairs AS (
    SELECT x.item AS a, y.item AS b, count(*) AS support
    FROM cells x JOIN cells y ON x.basket = y.basket AND x.item <> y.item
    GROUP BY ALL
)
"""


def build_frequent_itemsets_ctes(
    min_support_expr: str,
    name: str = "frequent",
    cells: str = "cells",
    group: str = "0",
) -> str:
    """Build the recursive CTEs that mine frequent itemsets per group.

    ``<name>(grp, items, support)`` holds the itemsets and ``<name>_hits(grp, basket, items)`` their
    occurrences. ``min_support_expr`` may reference ``n``, the number of baskets in the group.
    """
    return f"""
{name}_cells AS (
    SELECT grp, basket, item, {min_support_expr} AS min_support
    FROM (SELECT {group} AS grp, basket, item FROM {cells})
    JOIN (SELECT {group} AS grp, count(DISTINCT basket) AS n FROM {cells} GROUP BY ALL) USING (grp)
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= min_support
),
{name}_hits AS (
    SELECT grp, basket, [item] AS items, item AS last_item FROM {name}_cells
    UNION ALL
    SELECT h.grp, h.basket, list_append(h.items, c.item), c.item
    FROM {name}_hits h
    JOIN {name}_cells c ON c.grp = h.grp AND c.basket = h.basket AND c.item > h.last_item
    QUALIFY count(*) OVER (PARTITION BY h.grp, h.items, c.item) >= c.min_support
),
{name} AS (SELECT grp, items, count(*) AS support FROM {name}_hits GROUP BY ALL)
"""


def held(itemsets_table: str, cells: str = "cells") -> str:
    """Build ``held(items, basket)``, matching each distinct itemset to baskets that contain it."""
    return f"""
held AS (
    SELECT items, basket
    FROM (
        SELECT items, arg_min(item, baskets) AS item
        FROM (SELECT items, unnest(items) AS item FROM {itemsets_table})
        JOIN (SELECT item, count(*) AS baskets FROM {cells} GROUP BY item) USING (item)
        GROUP BY items
    )
    JOIN (SELECT basket, item, list(item) OVER (PARTITION BY basket) AS content FROM {cells})
        USING (item)
    WHERE list_has_all(content, items)
)
"""


def build_item_lists_cte(table: str, column: str) -> str:
    """Build the ``lists`` CTE: sort and deduplicate ``column`` as ``items``, dropping empty lists."""
    return f"""
lists AS (SELECT *, list_sort(list_distinct({column})) AS items FROM {table} WHERE len(items) > 0)
"""


def build_chunk_id_expr(key: str, num_chunks: int | str) -> str:
    """Build the SQL expression that hashes a basket key to a chunk ID."""
    return f"('0x' || substr(md5({key}), 1, 8))::BIGINT % {num_chunks}"


# ``parts`` pairs each frequent itemset with every subset formed by removing one ``item``.
SUBSETS_CTE = """
parts AS (
    SELECT items, support, item, list_filter(items, lambda other: other <> item) AS part
    FROM (SELECT items, support, unnest(items) AS item FROM frequent)
)
"""
