"""Small synthetic versions of all input tables, with edge-case rows for testing."""

import random
from datetime import date, datetime, time, timedelta

import pyarrow
import pyarrow.parquet

from tests.helpers import EDGE_CASE_IDS

_TEXT = pyarrow.string()
_LONG = pyarrow.int64()
_TIME = pyarrow.timestamp("us")
_LINE_SCHEMA = {"file_name": _TEXT, "line_no": _LONG, "raw_line": _TEXT}
_SCHEMAS = {
    "purchases": {
        "sold_on": pyarrow.date32(),
        "customer_id": _LONG,
        "store_code": _TEXT,
        "product_id": _TEXT,
        "paid_cents": _LONG,
        "received_at": _TIME,
    },
    "products": {"product_id": _TEXT, "subclass": _TEXT, "department": _TEXT},
    "households": {"customer_id": _LONG, "took_offer": pyarrow.int32()},
    "watchlist": {"set_id": _LONG, "product_ids": pyarrow.list_(_TEXT)},
    "till_lines": _LINE_SCHEMA,
    "visits": {
        "user_id": _TEXT,
        "business_id": _TEXT,
        "visited_at": _TIME,
        "received_at": _TIME,
    },
    "visit_edits": {
        "edit_id": _LONG,
        "edit_kind": _TEXT,
        "user_id": _TEXT,
        "business_id": _TEXT,
        "edited_at": _TIME,
        "received_at": _TIME,
    },
    "saved_lists": {
        "list_id": _LONG,
        "owner_id": _TEXT,
        "business_ids": pyarrow.list_(_TEXT),
    },
    "review_lines": _LINE_SCHEMA,
    "report_lines": _LINE_SCHEMA,
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    "part": {"p_partkey": _LONG, "p_brand": _TEXT},
}

_PRODUCTS = [*EDGE_CASE_IDS, "x" * 300, *(f"rare{i}" for i in range(30))]
_BUSINESSES = [
    *EDGE_CASE_IDS,
    "it's",
    'the "inn"',
    'o\'x "2"',
    "back\\slash",
    *map(str, range(20, 45)),
]
_USERS = [*EDGE_CASE_IDS, *(f"user{i}" for i in range(45))]


def write_tables(output_dir, empty=False):
    """Write each table to ``<name>.parquet``. If ``empty`` is set, write only the schemas."""
    rng = random.Random(7)
    purchases = _purchases(rng)
    visits = _generate_visits(rng)
    tables = {
        "purchases": purchases,
        "products": _generate_products(rng),
        "households": [
            (customer_id, rng.choice([0, 1, 2, None])) for customer_id in range(-5, 30)
        ],
        "watchlist": list(enumerate(_generate_item_lists(rng, _PRODUCTS))),
        "till_lines": _generate_retail_lines(rng),
        "visits": visits,
        "visit_edits": _generate_edits(rng, visits),
        "saved_lists": [
            (list_id, rng.choice([None, *_USERS[:5]]), ids)
            for list_id, ids in enumerate(_generate_item_lists(rng, _BUSINESSES))
        ],
        "review_lines": _generate_review_lines(rng, visits),
        "report_lines": _generate_report_lines(random.Random(8)),
        "lineitem": [
            (rng.randrange(40), rng.choice([None, *range(12)])) for _ in range(160)
        ],
        "part": list(enumerate([None, "a", "a", *EDGE_CASE_IDS[:7]])),
    }
    for name, columns in _SCHEMAS.items():
        records = (
            []
            if empty
            else [dict(zip(columns, row, strict=True)) for row in tables[name]]
        )
        table = pyarrow.Table.from_pylist(records, pyarrow.schema(columns))
        pyarrow.parquet.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _sample_skewed_ids(rng, ids, count):
    return rng.choices(ids, [1 / rank for rank in range(1, len(ids) + 1)], k=count)


def _inject_duplicates_and_nulls(rng, rows, nullable_indices):
    """Return the rows plus exact duplicates, late duplicates and copies with one null column."""
    late_duplicates = [
        (*row[:-1], row[-1] + timedelta(days=9)) for row in rng.sample(rows, 15)
    ]
    rows_with_nulls = [
        (*row[:col_index], None, *row[col_index + 1 :])
        for col_index in nullable_indices
        for row in rng.sample(rows, 4)
    ]
    return rows + rng.sample(rows, 15) + late_duplicates + rows_with_nulls


def _sample_arrival_delay(rng):
    return timedelta(hours=rng.choice([0, 0, 0, 0, 1, 1, 24, 24.001, 900]))


def _purchases(rng):
    rows = []
    for _ in range(170):
        day = date(2024, 1, 10) + timedelta(days=rng.randrange(35))
        customer = rng.randrange(-2, 14)
        store = rng.choice(["S1", "S1", "s1", ""])
        drink = rng.choice(["tea", "chai"])
        products = [*_sample_skewed_ids(rng, _PRODUCTS, rng.randint(0, 4)), drink]
        if rng.random() < (0.25 if day.month == 2 else 0.05):
            products += EDGE_CASE_IDS[-4:]
        for product in products:
            paid_cents = rng.choice([-120, 0, 99, 250, 250, 1999])
            received_at = datetime.combine(day, time(12)) + _sample_arrival_delay(rng)
            rows.append((day, customer, store, product, paid_cents, received_at))
    # Dates a century apart are formatted as the same basket key.
    received_at = datetime(2024, 2, 1)
    rows += [
        (date(2024, 3, 1), 0, "S1", product, 10, received_at)
        for product in _PRODUCTS[10:23]
    ]
    rows += [
        (date(1924, 3, 1), 0, "S1", product, 10, received_at)
        for product in _PRODUCTS[20:33]
    ]
    return _inject_duplicates_and_nulls(rng, rows, range(5))


def _generate_products(rng):
    rows = [
        (
            product,
            rng.choice(["7", "007", "", None]),
            rng.choice(["food", "Food", "", None]),
        )
        for product in _PRODUCTS[1:]
    ]
    return [*rows, ("tea", "drinks", "drinks"), ("chai", "drinks", "drinks")]


def _generate_item_lists(rng, ids):
    item_lists = [
        _sample_skewed_ids(rng, [*ids, None], rng.randint(1, 4)) for _ in range(40)
    ]
    return [
        *item_lists,
        *item_lists[:3],
        None,
        [],
        [None],
        ["unknown"],
        [ids[0], "unknown"],
        ids,
    ]


def _generate_visits(rng):
    rows = []

    def add_visit(user, business, visited_at):
        rows.append(
            (user, business, visited_at, visited_at + _sample_arrival_delay(rng))
        )

    # The days around 10 March span a daylight saving transition in the test session's time zone.
    for user in _USERS:
        visited_at = datetime(2024, 3, 8) + timedelta(hours=rng.randrange(100))
        for business in _sample_skewed_ids(rng, _BUSINESSES, rng.randint(1, 14)):
            visited_at += timedelta(hours=rng.choice([0, 1, 3, 3.0001, 30]))
            add_visit(user, business, visited_at)
    for user_group, shared_businesses in (
        (_USERS[:4], _BUSINESSES[7:18]),
        (_USERS[3:6], _BUSINESSES[25:35]),
    ):
        for day, business in enumerate(shared_businesses, start=1):
            for user in user_group:
                add_visit(user, business, datetime(2024, 2, day, 20))
    for user in _USERS[20:34]:
        for business in _BUSINESSES[13:17]:
            add_visit(user, business, datetime(2024, 2, 20, 9))
    # A visit with a far-future event time that is received repeatedly.
    rows += [
        ("a", "a", datetime(2031, 1, 1), datetime(2024, month, 2))
        for month in (2, 3, 4)
    ]
    return _inject_duplicates_and_nulls(rng, rows, range(3))


def _generate_edits(rng, visits):
    rows = []
    pairs = [row[:2] for row in rng.sample(visits, 40)] + [
        ("newcomer", "a"),
        ("a", None),
    ]
    pairs += [
        (rng.choice([None, *_USERS]), rng.choice(_BUSINESSES[:9])) for _ in range(20)
    ]
    for edit_id in rng.sample(range(1000), 150):
        kind = rng.choice(["add"] * 10 + ["remove"] * 8 + ["erase", "flag", "ADD"])
        edited_at = datetime(2024, 5, rng.randint(1, 4))
        rows.append(
            (
                edit_id,
                kind,
                *rng.choice(pairs),
                edited_at,
                edited_at + timedelta(rng.randrange(9)),
            )
        )
    return rows + rows[:5]


def _assign_lines_to_files(rng, headers, lines):
    files = {name: [header] for name, header in headers.items()}
    for line in [*lines, *headers.values(), *headers.values()]:
        rng.choice(list(files.values())).append(line)
    files["header only.csv"] = ["nothing,follows"]
    return [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]


def _generate_review_lines(rng, visits):
    lines = [f"{user},{business}" for user, business, *_ in visits]
    lines += ["", "no comma", ",", "a,b,extra", ' a ,"b"', "   "]
    return _assign_lines_to_files(
        rng, {"r.csv": "user_id,business_id", "_r=2/%.csv": "u;b"}, lines
    )


def _generate_report_lines(rng):
    def sample_itemset_string():
        ids = _sample_skewed_ids(rng, [*_BUSINESSES, "(gone)"], rng.randint(1, 3))
        return repr(tuple(ids)) if len(ids) > 1 else f"('{ids[0]}')"

    lines = [",".join(sample_itemset_string() for _ in range(6)) for _ in range(24)]
    lines += [
        "",
        "Duration:3",
        "('a'), ('7')",
        "('a', '7'",
        "('a','7')",
        "('7'),",
        '("7")',
    ]
    lines += ["Candidates:", "Frequent Itemsets:"] * 3
    rng.shuffle(lines)
    return _assign_lines_to_files(
        rng, {"a.txt": "Candidates:", "cut+ %.txt": "('a')"}, lines
    )


def _generate_retail_lines(rng):
    lines = []
    for _ in range(900):
        day = rng.choice(["1/5/2024", "01/05/24", "25/12/2023", "#x/ /", '123/"/\\'])
        customer = rng.choice(["0", "-0", "007", " +7 ", "-012", "9" * 26, "31", "32"])
        product = rng.choice(
            ["000", "0045", "45 ", "-45", "100", "98", "8" * 26, "3", "4", "5"]
        )
        fields = [day, customer, "", "S1", "till", product, "1", "99", "dented, cheap"]
        quote = rng.choice(["", '"'])
        lines.append(
            ",".join(f"{quote}{field}{quote}" for field in fields[: rng.randint(6, 9)])
        )
    # Deliberately malformed lines, one for each failure mode.
    lines += [
        "",
        "2024-01-05,1,,,,1",
        "1/2/3/4,1,,,,1",
        "1/5/24",
        "1/5/24,x",
        "1/5/24,1,,,",
    ]
    lines += ["1/5/24,,,,,1", "1/5/24,1,,,,1.5", "1/5/24,1,,,,"]
    lines += ["1/5/24,\u0663,,,,1", "1/5/24,1\u2028,,,,1"]
    headers = {"a.csv": "date,customer", "b.csv": "1/1/24,1,,,,1", "c.csv": ""}
    return _assign_lines_to_files(rng, headers, lines)
