"""Small edge-case retail tables that satisfy only the key constraints of the exports.

All rows, including the malformed dates and CSV lines, are synthetic test data.
"""

import calendar
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.schemas import TABLES

Rows = list[tuple]

INVALID_DATES = (
    "",
    "pending",
    "12345",
    "2019-02-30",
    "31/12/2020",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-1-5",
    "0000-00-00",
    "1/2/20",
    "٢٠٢٠-٠١-٠٥",
)
EDGE_CASE_TEXTS = (
    "plain",
    "a, b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    " NA",
    "NA",
    "",
    " ",
    "#1",
    "é😀" * 30,
    '"',
    None,
)
TRAFFIC_HEADER = (
    "visit_date,traffic_source,sessions,visitors,page_views,bounce_rate,avg_seconds"
)

HOT_PRODUCT, HOT_ORDER, HOT_CUSTOMER = 1, 1, 1
LOAD_YEARS = (2020, 2022, 2023)


def money(value: float | str | None) -> Decimal | None:
    """Convert a value to a Decimal with two decimal places, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def days(start: date, end: date) -> Iterator[date]:
    """Iterate over the dates from ``start`` to ``end``, inclusive."""
    return (start + timedelta(n) for n in range((end - start).days + 1))


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the tables as Parquet files with their declared schemas and return the directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLES[name].schema)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _add_duplicates(rng: Random, rows: Rows) -> Rows:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_date(rng: Random) -> date:
    return date(rng.choice((2018, 2020, 2021, 2022)), 1, 1) + timedelta(
        rng.randrange(380)
    )


def _random_date_string(rng: Random) -> str | None:
    day = _random_date(rng)
    date_strings = (
        day.isoformat(),
        f"{day.month}/{day.day}/{day.year}",
        f"{day:%m/%d/%Y}",
    )
    return _maybe_null(rng, rng.choice((*date_strings, rng.choice(INVALID_DATES))))


def _generate_products(rng: Random) -> Rows:
    categories = ("Everyday", "Everyday", "Junior", "junior ", "", "ALL", None)
    prices = (None, -5, -1, -0.5, 0, 10, 10, 10, 19.99, 25, 40, 295)
    rows = [
        (
            product_id,
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(categories),
            None,
            rng.choice(("S", "M", None)),
            "chalk",
            money(rng.choice(prices)),
            money(rng.choice((None, 0, 3, 6, 10, 12.5))),
        )
        for product_id in range(5, 45)
    ]
    return [
        (HOT_PRODUCT, "Best seller", "Everyday", None, "M", None, money(20), money(7)),
        (2, "Alone", "Solo", None, "S", None, money(12), money(12)),
        (3, "Same cost", "Flat", None, "S", None, money(10.1), money(0.1)),
        (4, "Same cost", "Flat", None, "S", None, money(30), money(0.1)),
        *rows,
    ]


def _generate_orders(rng: Random) -> Rows:
    return [
        (
            order_id,
            (
                _random_date(rng)
                if order_id == HOT_ORDER
                else _maybe_null(rng, _random_date(rng))
            ),
            _maybe_null(rng, rng.choice((HOT_CUSTOMER, *rng.sample(range(2, 70), 2)))),
            1 if order_id == HOT_ORDER else _maybe_null(rng, rng.randrange(1, 9)),
            rng.choice(("completed", "cancelled", None)),
            "card",
            None,
            datetime(rng.choice(LOAD_YEARS), 12, 31, 23, 59, 59, rng.randrange(10**6)),
        )
        for order_id in range(1, 260)
    ]


def _generate_order_items(rng: Random) -> Rows:
    rows = [
        (
            rng.choice((HOT_ORDER, *rng.sample(range(2, 280), 2))),
            _maybe_null(rng, rng.choice((HOT_PRODUCT, *rng.sample(range(2, 48), 2)))),
            _maybe_null(rng, rng.choice((-1, 0, 1, 1, 1, 2, 3, 10, 120))),
            _maybe_null(rng, money(rng.choice((0, -2, 10, 10, 10, 20, 19.99)))),
            _maybe_null(
                rng, money(rng.choice((0, 0, 0, -1, 1, 2, 3, 5, 10, 20, 20.01)))
            ),
            rng.choice((None, None, "A", "B", "a", "A ", "NO_PROMO", "")),
            None,
        )
        for _ in range(1200)
    ]
    item = (HOT_ORDER, HOT_PRODUCT, 1, money(10), money(11))
    duplicates_after_cleaning = [
        (*item, None, None),
        (*item, None, "B"),
        (*item, "NO_PROMO", None),
    ]
    return rows + duplicates_after_cleaning


def _generate_inventory(rng: Random) -> Rows:
    rows = []
    for product_id in range(1, 48):
        for month_index in rng.sample(
            range(2020 * 12, 2023 * 12), rng.choice((1, 8, 25))
        ):
            year = month_index // 12
            month = month_index % 12 + 1
            days_in_month = calendar.monthrange(year, month)[1]
            for day in (15, days_in_month) if rng.random() < 0.05 else (days_in_month,):
                units_sold = (
                    0 if product_id % 11 == 0 else rng.choice((-1, 0, 10, 31, 62, 90))
                )
                metrics = (
                    rng.choice((-3, 0, 30, 90, 270)),
                    5,
                    units_sold,
                    rng.choice((0, 0, 0, 3, 12, days_in_month, 45, -1)),
                    rng.choice((0, 0, 1, 2)),
                )
                nullable_metrics = [_maybe_null(rng, metric) for metric in metrics]
                rows.append((product_id, date(year, month, day), *nullable_metrics))
    return rows


def _generate_stockout_periods(rng: Random) -> Rows:
    starts = [_random_date(rng) for _ in range(60)]
    ends = [start + timedelta(rng.choice((-3, 0, 4, 45))) for start in starts]
    return [
        (rng.randrange(30, 50), _maybe_null(rng, start), _maybe_null(rng, end))
        for start, end in zip(starts, ends, strict=True)
    ]


def _generate_ledger(rng: Random) -> Rows:
    def generate_entries(
        store_id: int, start: date, end: date, fraction: float = 1
    ) -> Rows:
        return [
            (
                store_id,
                day,
                _maybe_null(
                    rng, money(rng.choice((0, -20, *rng.sample(range(900), 9))))
                ),
                _maybe_null(rng, money(rng.uniform(1, 500))),
            )
            for day in days(start, end)
            if day in (start, end) or rng.random() < fraction
        ]

    monday = date(2021, 1, 4)
    return [
        *generate_entries(1, date(2011, 12, 28), date(2016, 12, 31), fraction=0.1),
        *generate_entries(1, date(2018, 1, 1), date(2023, 2, 3), fraction=0.7),
        *generate_entries(2, monday, monday + timedelta(weeks=103), fraction=0.3),
        *generate_entries(3, monday, monday + timedelta(weeks=102), fraction=0.3),
        *generate_entries(4, date(2019, 3, 1), date(2021, 5, 20), fraction=0.3),
        *[
            (5, day, money(0.1), money(0.07))
            for day in days(date(2021, 12, 1), date(2022, 1, 20))
        ],
        *[(6, day, None, None) for day in days(date(2022, 4, 28), date(2022, 5, 3))],
        (7, date(2022, 5, 1), money(5), None),
        (8, date(2020, 2, 29), money(9), money(4)),
        (8, date(2021, 12, 20), money(7), money(-3)),
        (8, date(2021, 12, 21), money(-7), money(1)),
        (8, date(2022, 1, 1), money(3), money(2)),
        (9, date(2022, 12, 25), money(0), money(0)),
    ]


def _generate_promotions() -> Rows:
    campaigns = (
        ("A", "percentage", 10, "3/1/2022", "3/20/2022", None),
        ("B", "fixed", 50, "2022-03-15", "2022-04-02", "Everyday"),
        ("C", "percentage", 30, "12/20/2021", "1/5/2022", "ALL"),
        ("D", "percentage", -5, "6/5/2022", "6/5/2022", "Junior"),
        ("E", "percentage", 20, "3/27/2022", "3/9/2022", None),
        ("F", "fixed", 35, "4/4/2022", "TBD", None),
        ("G", "Percentage", None, "11/20/2022", "12/31/2099", "junior "),
        ("NO_PROMO", "fixed", 1, "2/10/2020", "3/1/2020", ""),
        (None, "percentage", 15, "7/1/2022", "7/9/2022", None),
        (None, "fixed", 15, "7/5/2022", "7/12/2022", None),
    )
    rows = [
        (
            code,
            f"Sale {code}",
            kind,
            money(value),
            start,
            end,
            category,
            kind[:3],
            0,
            None,
        )
        for code, kind, value, start, end, category in campaigns
    ]
    return [*rows, (None,) * 10, (None,) * 10]


def _generate_traffic() -> Rows:
    files = {
        "site.csv": (
            TRAFFIC_HEADER,
            "2020-01-05,search,1,2,3,0.5,10",
            '1/6/2020,"mail, ""weekly""",-1,"2",NA,"NaN",',
            "",
            ",,,,,,",
            '"","""",007,999999999999999999,NULL,-0.0,N/A',
            TRAFFIC_HEADER,
            "2020-01-05,search,1,2,3,0.5",
            "2020-01-05,search,1,2,3,0.5,10,",
            '2020-01-05,"open,1,2,3,0.5,10',
            '2020-01-05,mid"quote,1,2,3,0.5,10',
            '2020-01-05,"closed"early,1,2,3,0.5,10',
            "2020-02-30,search,1,2,3,0.5,10",
            "2020-01-05, NA, 1,2,3,0.5,10",
            "2020-01-05,search,1234567890123456789,2,3,.5,1e3",
            '2020-01-05,"' + 'long "" 😀, ' * 5000 + '",1,2,3,0.5,10',
            " ",
        ),
        "typed.csv": (
            'n,"x,y",NA,,n',
            "1,1,2020-01-05,,1",
            "-2,2.5,1/6/2020,NA,2020-01-05",
            "3,4",
        ),
        "header_only.csv": ("a,b",),
        "empty_header.csv": ("", "1,2"),
        "broken_header.csv": ('a,"b', "1,2"),
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def generate_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    regions = ("Coast", "Coast", "Delta", "coast ", "😀", "￮", None)
    items = _generate_order_items(rng)
    base_tables = {
        "order_items": items,
        "shop_orders": _generate_orders(rng),
        "shop_customers": [
            (
                customer_id,
                1,
                rng.choice(EDGE_CASE_TEXTS),
                "2020-01-05" if customer_id <= 10 else "soon",
                rng.choice(("female", "Female ", "male", None)),
                rng.choice(("16-22", "56+", None)),
                rng.choice(("friend", "", None)),
            )
            for customer_id in range(1, 60)
        ],
        "shipments": [
            (
                order_id,
                _random_date_string(rng),
                _random_date_string(rng),
                _maybe_null(rng, money(4)),
            )
            for order_id, *_ in items[:400]
        ],
        "order_returns": [
            (
                return_id,
                _maybe_null(rng, order_id),
                product_id,
                None,
                rng.choice(("too_tight", "TOO_TIGHT", "", None)),
                rng.choice((None, -1, 0, 1, 1, 4)),
                _maybe_null(rng, money(9.5)),
            )
            for return_id, (order_id, product_id, *_) in enumerate(items[:250])
        ],
        "product_reviews": [
            (
                review_id,
                1,
                product_id,
                1,
                None,
                rng.choice((None, 0, 1, 4, 5, 10)),
                text,
            )
            for review_id, text in enumerate(EDGE_CASE_TEXTS * 10)
            for product_id in [_maybe_null(rng, rng.randrange(1, 55))]
        ],
        "inventory": _generate_inventory(rng),
        "daily_ledger": _generate_ledger(rng),
        "promotions": _generate_promotions(),
    }
    return {name: _add_duplicates(rng, rows) for name, rows in base_tables.items()} | {
        "products": _generate_products(rng),
        "zip_areas": [
            (code, None, region, "Ward") for code, region in enumerate(regions, 1)
        ],
        "traffic_csv_lines": _generate_traffic(),
        "stockout_periods": _add_duplicates(rng, _generate_stockout_periods(rng)),
    }
