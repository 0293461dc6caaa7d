"""Generate a small synthetic marketplace dataset with far more quality issues than real data.

Nullable columns often contain nulls, keys are duplicated or orphaned, and each table is skewed so
that one hot key accounts for about a third of the rows.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from starloom.functions.csv import NULL_MARKERS
from starloom.functions.orders import APPROVAL, CARRIER, DELIVERY, ESTIMATE, PURCHASE
from starloom.sources.schemas import RAW_TABLE_SPECS
from tests.support import at

ORDER_COUNT = 900
STATUSES = ["delivered"] * 12 + ["canceled", "unavailable", "shipped"]
STATUSES += ["Delivered", " delivered", ""]
CITIES = ["Vila Azul", "VILA  AZUL ", "São Luar", "Sa\u0303o Luar", "sao\tluar"]
CITIES += ["", " ", "\U0001f3d9"]
STATES = ["AA", "BB", "CC", "aa", ""]
CATEGORIES = ["casa", "Casa", "casa ", "", "jogos", "livros", "moda", "unknown"]
TRANSLATIONS = [
    ("casa", "home"),
    ("casa", "home"),
    ("jogos", "toys"),
    ("jogos", "games"),
    ("livros", None),
    ("moda", "home"),
    ("unused", "unused"),
]
REVIEW_MESSAGES = ['came "late", twice\r\nagain', "broken \\", "\n", " NA ", "NA"]
REVIEW_MESSAGES += ["lid cracked \U0001f642", "a\rb"]
BUSY_DAYS = ["2018-03-01", "2018-04-01", "2018-05-01", "2018-07-15"]
RARE_DAYS = ["1969-12-10", "2015-12-20", "2017-03-01", "2018-12-20"]
TIME_OFFSETS_SECONDS = [
    0,
    1,
    -1,
    1799,
    1800,
    1801,
    3599.999,
    3600,
    -5400,
    86_400,
    200_000,
    700_000,
    1_500_000,
]


class RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, prefix: str, count: int) -> str:
        """Return one of `count` IDs or a few orphan IDs, choosing the first a third of the time."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 3)}"

    def money(self) -> float | None:
        cents = self.choice([0, -5, *(self.randrange(1, 30_000) for _ in range(9))])
        return self.maybe(cents / 100)

    def moment(self) -> datetime:
        start = at(self.choice(RARE_DAYS if self.random() < 0.08 else BUSY_DAYS))
        return start + timedelta(
            days=self.randrange(28), seconds=self.choice(TIME_OFFSETS_SECONDS[:9])
        )

    def address(self, prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": self.maybe(self.key("0", 40)),
            f"{prefix}_city": self.pick(CITIES),
            f"{prefix}_state": self.pick(STATES[:1] * 12 + STATES),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tables = {
        "raw_orders": [_generate_order(rng, f"o{i}") for i in range(ORDER_COUNT)],
        "raw_customers": [_generate_customer(rng, i) for i in range(600)],
        "raw_order_items": rng.with_copies(
            [_generate_order_item(rng) for _ in range(2_000)]
        ),
        "raw_order_payments": rng.with_copies(
            [_generate_payment(rng) for _ in range(1_200)]
        ),
        "raw_order_reviews": rng.with_copies(
            [_generate_review(rng) for _ in range(1_000)]
        ),
        "raw_products": [_generate_product(rng, i) for i in range(120)],
        "raw_category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in TRANSLATIONS
        ],
        "raw_sellers": [
            {"seller_id": f"s{i}", **rng.address("seller")} for i in range(25)
        ],
        "raw_geolocation": rng.with_copies(
            [_generate_geolocation(rng) for _ in range(160)]
        ),
        "order_updates": rng.with_copies(
            [_generate_order_update(rng, i) for i in range(500)]
        ),
    }
    return {**tables, "landing_files": _generate_landing_files(rng, tables)}


def _generate_order(rng: RandomDataGenerator, order_id: str) -> dict:
    order = {
        "order_id": order_id,
        "customer_id": rng.maybe(rng.key("c", 600)),
        "order_status": rng.pick(STATUSES),
    }
    timestamp = rng.moment()
    order[ESTIMATE] = rng.maybe(timestamp + timedelta(days=rng.randrange(-1, 25)))
    for column in (PURCHASE, APPROVAL, CARRIER, DELIVERY):
        order[column] = rng.maybe(timestamp)
        timestamp += timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))
    return order


def _generate_customer(rng: RandomDataGenerator, index: int) -> dict:
    unique_id = rng.maybe(rng.key("u", 200))
    return {
        "customer_id": f"c{index}",
        "customer_unique_id": unique_id,
        **rng.address("customer"),
    }


def _generate_order_item(rng: RandomDataGenerator) -> dict:
    return {
        "order_id": rng.key("o", ORDER_COUNT + 20),
        "order_item_id": rng.randrange(1, 4),
        "product_id": rng.maybe(rng.key("p", 120)),
        "seller_id": rng.maybe(rng.key("s", 25)),
        "shipping_limit_date": rng.maybe(rng.moment()),
        "price": rng.money(),
        "freight_value": rng.money(),
    }


def _generate_payment(rng: RandomDataGenerator) -> dict:
    return {
        "order_id": rng.key("o", ORDER_COUNT),
        "payment_sequential": rng.randrange(1, 3),
        "payment_type": rng.pick(
            ["credit_card", "voucher", "Voucher", "bank_slip", ""]
        ),
        "payment_installments": rng.pick(range(6)),
        "payment_value": rng.money(),
    }


def _generate_review(rng: RandomDataGenerator) -> dict:
    return {
        "review_id": rng.key("r", 2_000),
        "order_id": rng.key("o", ORDER_COUNT),
        "review_score": rng.pick(range(6)),
        "review_comment_title": rng.maybe("Title, with a comma", 0.8),
        "review_comment_message": rng.pick(REVIEW_MESSAGES),
        "review_creation_date": rng.maybe(rng.moment()),
    }


def _generate_product(rng: RandomDataGenerator, index: int) -> dict:
    size_columns = (
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    return {
        "product_id": f"p{index}",
        "product_category_name": rng.pick(CATEGORIES),
        **{name: rng.maybe(float(rng.randrange(30))) for name in size_columns},
    }


def _generate_geolocation(rng: RandomDataGenerator) -> dict:
    inlier = (rng.gauss(-20, 0.4), rng.gauss(-45, 0.4))
    lat, lng = rng.choice(
        [inlier] * 12 + [(0.0, 0.0), (89.9, 179.9), (-95.0, 200.0), inlier[::-1]]
    )
    coordinates = {"geolocation_lat": rng.maybe(lat), "geolocation_lng": rng.maybe(lng)}
    return {**coordinates, **rng.address("geolocation")}


def _generate_order_update(rng: RandomDataGenerator, update_id: int) -> dict:
    existing_ids = [rng.key("o", 100), rng.key("o", 100)]
    order_id = rng.choice([*existing_ids, f"o{ORDER_COUNT + rng.randrange(20)}"])
    changed_at = at("2018-05-10") + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))
    is_deleted = rng.random() < 0.2
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS)),
        "is_deleted": is_deleted,
        **({"order_id": order_id} if is_deleted else _generate_order(rng, order_id)),
    }


def _generate_landing_files(
    rng: RandomDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    files = [
        (
            f"delivery-{part}",
            f"{stem}.csv",
            _generate_malformed_csv(rng, [*spec.columns], rows[part::3]),
        )
        for spec in RAW_TABLE_SPECS
        for rows in [tables[spec.name]]
        for part, stem in enumerate([spec.stem, spec.stem, spec.stem.title()])
    ]
    invalid_names = [
        "ORDERS.CSV",
        "old/orders.csv",
        "orders.v2.csv",
        "orders.csv.bak",
        "é.csv",
    ]
    files += [("delivery-0", name, 'order_id\n"unclosed') for name in invalid_names]
    files += [
        ("delivery-3", "orders.csv", "order_id,order_status\r\n"),
        (
            "delivery-3",
            "coupons.csv",
            'code,Code,"a.b `c`",price\n007,x,-1,1.5\n""\n,,,,\n8,y,0,2',
        ),
        ("delivery-3", "blank.csv", "\n\nonly,header"),
    ]
    columns = ("folder", "file_name", "body")
    return [
        {"file_id": file_id, "landed_at": at("2018-09-01"), **dict(zip(columns, file))}
        for file_id, file in enumerate(files)
    ]


def _generate_malformed_csv(
    rng: RandomDataGenerator, columns: list[str], rows: list[dict]
) -> str:
    """Serialize `rows` as CSV, injecting schema drift, invalid values and malformed records."""
    header = (
        [*columns, "note"]
        if rng.random() < 0.5
        else columns[: rng.choice([-1, None, None])]
    )
    rng.shuffle(header)
    invalid_values = [
        "2018-02-30 10:00:00",
        "2018-3-1 10:00:00",
        "2018-03-01 24:00:00",
        "ten",
        "1e3",
        " 5",
    ]
    records = [header]
    for row in rows:
        cells = [_format_csv_cell(rng, row.get(name)) for name in header]
        if rng.random() < 0.08:
            cells[rng.randrange(len(cells))] = rng.choice(invalid_values)
        records.append(rng.choice([cells] * 30 + [cells[:-1], [*cells, ""], []]))

    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_end = rng.choice(["\n", "\r\n"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return (
        rng.choice(["", "\ufeff"]) + line_end.join(lines) + rng.choice(["", line_end])
    )


def _format_csv_cell(rng: RandomDataGenerator, value) -> str:
    if value is None:
        return rng.choice(NULL_MARKERS)
    return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
