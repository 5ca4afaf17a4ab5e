"""Small synthetic input tables covering edge cases and common data quality problems.

Values are sampled from short lists, so ties, duplicates and nulls are frequent. Keys are skewed:
one customer, one product and one sale each account for about a third of their table's rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from salesmill.sources import schemas
from tests.support import make_arrow_table

# This local time falls in the daylight saving gap of the tests' session time zone.
MARK = datetime(2024, 3, 10, 2, 30, 0, 250123)

AMOUNTS = [
    Decimal(text)
    for text in ("-7.50", "0.00", "0.01", "10.00", "10.00", "10.01", "12.35")
]
STATES = [
    "Ur",
    "ur",
    "Ur ",
    "Île/Sud",
    "St. Ka'l",
    "007",
    "a=b%20",
    "Unknown",
    "unknown",
    "",
]
CATEGORIES = ["home", " HOME ", "garden\t", "pet care", "Éco", ""]
PRODUCT_NAMES = ["Lamp", "lamp ", 'Rug, 12"', "Unknown", "Жук", "Mug", "Vase", ""]
REGIONS = ["East", " east ", "île", "West\N{NO-BREAK SPACE}", ""]
SEGMENTS = ["premium", " PREMIUM", "small business", "Budget", "unknown", ""]
NOTES = ['say "hi", then \\', "two\nlines", "crlf\r\nend", " padded ", "", "🎁" * 3000]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    source_sales = [generator.sale(sale_id) for sale_id in range(60)]
    stale_sales = [generator.sale(generator.key(70)) for _ in range(90)]
    return {
        "shop_orders": generator.with_repeats([generator.order(i) for i in range(900)]),
        "shop_customers": generator.with_repeats(
            [generator.customer(i) for i in range(36)]
        ),
        "shop_products": generator.with_repeats(
            [generator.product(i) for i in range(11)]
        ),
        "retail_sales": generator.with_repeats(
            [generator.retail_sale(i) for i in range(700)]
        ),
        "order_files": generator.order_files(),
        "source_sales": source_sales,
        "reporting_sales": generator.with_copies(source_sales[:30] + stale_sales),
        "source_changes": generator.with_copies(
            [generator.change(i) for i in range(300)]
        ),
        "load_marks": [
            {"table_name": "SalesData", "last_loaded_at": MARK},
            {"table_name": "SalesData", "last_loaded_at": MARK - timedelta(days=30)},
            {"table_name": "SalesData"},
            {"table_name": "SalesData ", "last_loaded_at": MARK + timedelta(days=1)},
            {"table_name": "salesdata", "last_loaded_at": MARK + timedelta(days=300)},
            {"table_name": "Refunds"},
        ],
    }


def write(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> None:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


class _RandomDataGenerator(Random):
    def maybe(self, values: Sequence):
        return None if self.random() < 0.04 else self.choice(values)

    def key(self, num_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(num_keys)

    def day(self, start: date, days: int, step: int = 1) -> date | None:
        return self.maybe(
            [start + timedelta(offset) for offset in range(0, days, step)]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Add near-duplicates that differ in one column, then add exact duplicates."""
        variants = []
        for row in self.choices(rows, k=len(rows) // 3):
            column = self.choice(list(row))
            variants.append(
                row | {column: self.choice([self.choice(rows)[column], None])}
            )
        return self.with_copies(rows + variants)

    def order(self, order_id: int) -> dict:
        statuses = ["Delivered"] * 5 + [
            "returned",
            " Returned",
            "cancelled",
            " Cancelled ",
        ]
        return {
            "order_id": order_id - 5,
            "customer_id": self.maybe([self.key(40)]),
            "product_id": self.maybe([self.key(13)]),
            "order_date": self.day(
                date(2022, 11, 30), 760, self.choice([1, 89, 90, 180, 180])
            ),
            "net_amount": self.maybe(
                AMOUNTS * 6 + [Decimal("99999999.99"), Decimal("-5000")]
            ),
            "status": self.maybe(statuses),
            "shipping_state": self.maybe(STATES),
            "quantity": self.maybe([1, 1, 2, 3, 0, -1]),
            "discount_pct": self.maybe([0, 5, 50]),
            "payment_method": self.maybe(["Card", "Cash"]),
            "order_note": self.choice(NOTES + [None] * 30),
        }

    def customer(self, customer_id: int) -> dict:
        dates = ["2020-02-29", "2021-02-29", "2021-3-4", " 2021-03-04", "2021-03-04\n"]
        email = f"user{self.randrange(40)}@example.org"
        return {
            "customer_id": customer_id,
            "first_name": self.maybe([" aLEX ", "mary-jane o'NEIL", " ", "иван\tпётр"]),
            "last_name": self.maybe(["de la  cruz", "ŁUK"]),
            "city": self.choice([None, "new CITY", " "]),
            "state": self.maybe(STATES),
            "customer_segment": self.maybe(SEGMENTS),
            "gender": self.maybe(["FEMALE", "non-binary "]),
            "email": self.maybe([f" {email}", email.upper(), "n/a"]),
            "registration_date": self.maybe([*dates, "2021-03-04", "0000-01-01", ""]),
            "is_active": self.maybe(["Yes"] * 6 + ["N", " no "]),
            "age": self.maybe([18, 80, 30, 45] * 3 + [17, 81]),
            "phone": self.maybe(
                [f"(0) {self.randrange(25)}", f"0-{self.randrange(25)}", "-"]
            ),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.maybe(PRODUCT_NAMES[:-1]),
            "category": self.maybe(CATEGORIES[:3]),
            "brand": self.maybe([" HP", "acme co", ""]),
            "status": self.maybe(["Active"] * 5 + ["Discontinued", " inactive "]),
            "list_price": self.maybe(AMOUNTS),
        }

    def retail_sale(self, sale_id: int) -> dict:
        return {
            "sale_id": sale_id,
            "sale_date": self.day(date(2023, 11, 20), 130),
            "sale_year": self.maybe([2024]),
            "sale_month": self.maybe([1, 2]),
            "product_name": self.maybe(PRODUCT_NAMES),
            "category": self.maybe(CATEGORIES),
            "region": self.maybe(REGIONS),
            "sales_rep": self.maybe(
                ["Kim", "kim", "Kim ", "Lee", "Ode", "Pat", "Ray", ""]
            ),
            "customer_segment": self.maybe(SEGMENTS),
            "net_amount": self.maybe(AMOUNTS),
            "discount_pct": self.choice([0, 5, 30, None]),
            "status": self.maybe(
                ["Completed"] * 8 + ["completed", "Completed ", "Pending"]
            ),
            "quantity": self.maybe([1, 2, 7]),
        }

    def sale(self, sale_id: int, around: datetime = MARK) -> dict:
        hours = self.choice([0, 0, -1, -168, -400, 30, 21, 200])
        offset = timedelta(hours=hours, microseconds=self.choice([-1, 0, 1]))
        return {
            "sale_id": sale_id,
            "sale_date": self.day(date(2023, 12, 31), 150, 31),
            "region": self.maybe(REGIONS),
            "product_name": self.maybe(PRODUCT_NAMES),
            "net_amount": self.maybe(AMOUNTS),
            "status": self.maybe(
                ["Completed", "Completed", "Pending", "Pending", "pending"]
            ),
            "updated_at": self.maybe([around + offset]),
        }

    def change(self, change_id: int) -> dict:
        start = self.choice([MARK, datetime(2024, 11, 1), datetime(2024, 12, 1)])
        offset = timedelta(
            hours=self.choice([0, 1, 49, 168]), microseconds=self.choice([-1, 0, 1])
        )
        change = {"change_id": change_id, "committed_at": start + offset}
        sale = self.sale(self.key(80), around=start + offset)
        if self.random() < 0.15:
            # Some delete events include the full deleted row rather than just its key.
            return (
                change
                | {"is_delete": True}
                | self.choice([{"sale_id": sale["sale_id"]}, sale])
            )
        return change | {"is_delete": False} | sale

    def order_files(self) -> list[dict]:
        columns = schemas.SHOP_ORDERS.names
        headers = [columns] * 3 + [
            columns[::-1],
            columns[:6],
            [*columns, "gift", "", "status", "gift"],
        ]
        texts = [self.csv_text(header) for header in headers * 2]
        texts += [
            "",
            "",
            "\n1\n",
            "order_id",
            "order_id\r\n\r\n7\r",
            texts[0],
            texts[0],
        ]
        texts.append(
            "flag,big,huge,real\nTrue,2147483648,9223372036854775808,1e-3\nFALSE,1,1,NaN"
        )
        return [
            {
                "file_id": file_id,
                "file_name": "orders.csv",
                "arrived_at": MARK + timedelta(hours=self.randrange(3)),
                "csv_text": text,
            }
            for file_id, text in enumerate(self.sample(texts, len(texts)))
        ]

    def csv_text(self, header: list[str]) -> str:
        valid_values = {
            "order_id": [str(order_id) for order_id in range(870, 930)],
            "order_date": ["2025-01-31", '"2024-02-29"'],
            "net_amount": ["5", "-0.5", "007.25", "9999999999999999.99", "NaN"],
            "status": ["Delivered", "delivered", " Cancelled ", "Cancelled"],
            "order_note": ["", '""', '"a,""b"",c"', " é ", '"' + 'x"",' * 4000 + '"'],
        }
        malformed = [
            "",
            " 1",
            "+1",
            "1.",
            "1.234",
            "1e3",
            "2147483648",
            "9" * 19,
            "1" + "0" * 16,
        ]
        malformed += [
            "2023-02-29",
            "2024-1-01",
            '"open',
            'in"side',
            '"a"b',
            "1,2",
            "١٢",
            "nan",
        ]
        lines = [",".join(header)]
        for _ in range(25):
            fields = [
                self.choice(valid_values.get(name, ["3", "-2147483648"]))
                for name in header
            ]
            if self.random() < 0.4:
                fields[self.randrange(len(fields))] = self.choice(malformed)
            lines.append(
                self.choice([",".join(fields)] * 20 + ["", lines[0], fields[0]])
            )
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join(lines) + self.choice([line_ending, ""])
