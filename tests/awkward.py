"""Generate a small retail dataset full of edge cases.

All people, addresses and malformed strings are synthetic. Values are drawn from short lists to
produce frequent ties, duplicates and conflicts, with keys skewed to one customer and one product.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import make_basket, write_exports
from tillhouse import schemas

EDGE_CASE_IDS = [None, "", "#7", "7.0", "007", " 7 ", "+7", "7\n", "-3", "0", "٧"]
EDGE_CASE_IDS += [str(2**63), str(2**63 - 1)]
EDGE_CASE_NUMBERS = [None, "", "NaN", "Infinity", "1e999", "5d", "0x10", "1,200.00"]
EDGE_CASE_NUMBERS += [" 12.5 ", "-.5", "2e1"]
EDGE_CASE_DATES = [
    None,
    "",
    "1990-02-30",
    "31/12/2024",
    " 2024-02-29 ",
    "0001-01-01",
    "2031-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "pending",
    "2025-02-30T10:00:00Z",
    "2025-09-30T24:00:00Z",
    "2025-09-30 23:59:59",
    "2025-09-30T16:00:00-08:00",
    " 2025-01-01T05:29:59.999999+05:30 ",
    "1969-12-31T23:59:59.5Z",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "Ünï",
    "ünï",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "￮",
    "😀",
]
EDGE_CASE_BASKETS = [
    None,
    "",
    "[]",
    "None",
    "[{}]",
    "[null]",
    "{'product_id': 2, 'quantity': 1, 'item_price': 5}",
    "[{'product_id': 2, 'quantity': None, 'item_price': 5}]",
    "[{'product_id': 2, 'quantity': 1, 'item_price': 5.5}, {'product_id': 3, 'quan",
    "[{'product_id': 2, 'quantity': 1, 'item_price': 5}] and more",
    "[{'product_id': 2, 'quantity': 1, 'item_price': 5}]]",
    "[{'product_id': '2', 'quantity': 2147483648, 'item_price': 1e2}]",
    "[{'product_id': 9223372036854775807, 'quantity': 2147483647, 'item_price': 4}]",
    "[{'product_id': 4, 'quantity': -2147483648, 'item_price': 4}]",
    ' [{"item_price":7,"note":"it\'s [a] {gift}","tags":[1],"product_id":3,"quantity":2}] ',
]
FEED_HEADERS = [
    ",".join(schemas.PRODUCT),
    'year,id,"brand",,material,id,Gender,productDisplayName',
    "id",
    "  ",
    None,
]
FEED_FIELDS = [
    "",
    "NA",
    " x ",
    "7",
    '"a,b"',
    r'"15\" \\ \n"',
    'in"side',
    "back\\",
    '""',
    "é",
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, typical_value, edge_cases: list):
        return typical_value if self.random() < 0.8 else self.choice(edge_cases)

    def some_id(self, max_id: int) -> int:
        return 1 if self.random() < 0.35 else self.randint(2, max_id)

    def label(self, *typical_values: str) -> str | None:
        return self.mostly(self.choice(typical_values), EDGE_CASE_STRINGS)

    def number(self, *typical_values: float) -> str | None:
        return self.mostly(str(self.choice(typical_values)), EDGE_CASE_NUMBERS)

    def moment(self) -> datetime:
        days = self.choice([0, 1, 2, 31, 95, 200, 290, 291, 330, 345])
        return datetime(2024, 12, 30, 23) + timedelta(
            days=days, minutes=15 * self.randint(0, 8)
        )

    def time(self) -> str | None:
        return self.mostly(f"{self.moment().isoformat()}Z", EDGE_CASE_TIMESTAMPS)

    def customer(self) -> dict:
        emails = [*EDGE_CASE_STRINGS, " P1@Shop.Example", "É@shop.example", "device-1"]
        devices = [None, "", "KIOSK", "kiosk "]
        birth_year = self.choice([1915, 1916, 1985, 2025, 2026])
        return {
            **{name: self.label("Ava", "Bo") for name in schemas.CUSTOMER},
            "customer_id": self.mostly(str(self.some_id(70)), EDGE_CASE_IDS),
            "email": self.mostly(f"p{self.randint(1, 150)}@shop.example", emails),
            "device_id": self.mostly(f"device-{self.randint(1, 200)}", devices),
            "birthdate": self.mostly(f"{birth_year}-06-01", EDGE_CASE_DATES),
            "first_join_date": self.mostly(
                self.choice(["2024-12-31", "2025-02-01"]), EDGE_CASE_DATES
            ),
            "home_location_lat": self.number(-90, 0, 0.05, 3, 999),
            "home_location_long": self.number(-180, 0, 0.5, 181),
        }

    def product(self) -> dict:
        synonyms = ["Skin", "Skin Care", "Perfumes", "Fragrance"]
        return {
            **{
                name: self.label("Red", "red", "Reds", "Re-d", "NA")
                for name in schemas.PRODUCT
            },
            "id": self.mostly(str(self.some_id(16)), EDGE_CASE_IDS),
            "gender": self.label("Men", "Boys", "Women", "Girls", "Unisex", "men"),
            "subCategory": self.label(*synonyms, "Dress", "Saree"),
            "articleType": self.label(
                "Tshirts", "T-Shirts", "Ipad", "Mens Grooming Kit", "Ipad "
            ),
            "year": self.mostly("2020", [*EDGE_CASE_IDS, str(2**31)]),
        }

    def line(self) -> tuple:
        return (
            self.mostly(self.some_id(13), [None, 99, 0, -3]),
            self.mostly(1, [None, 0, -1, 3]),
            self.mostly(self.choice([8, 10, 12]), [None, 0, -5, 1, 30, 100]),
        )

    def order(self) -> dict:
        line_items = [self.line() for _ in range(self.choice([1, 1, 2, 3, 6]))]
        statuses = [None, "success", "Success ", "Pending", "Refunded"]
        return {
            **{name: self.label("Card", " card ") for name in schemas.TRANSACTIONS},
            "created_at": self.time(),
            "shipment_date_limit": self.time(),
            "customer_id": self.mostly(str(self.some_id(80)), EDGE_CASE_IDS),
            "booking_id": self.mostly(
                f"b{self.randint(1, 500)}", [None, "", "B1", "b1"]
            ),
            "session_id": self.mostly(f"s{self.randint(1, 500)}", [None, ""]),
            "product_metadata": self.mostly(
                make_basket(*line_items), EDGE_CASE_BASKETS
            ),
            "payment_status": self.mostly(
                self.choice(["Success", "Success", "Failed"]), statuses
            ),
            "promo_amount": self.number(0, 2),
            "shipment_fee": self.number(0, 0.5),
            "total_amount": self.number(10, 10.5, 20, 0, -10),
            "shipment_location_lat": self.number(0, 0.25, 8, 90, -91),
            "shipment_location_long": self.number(0, 0.5, 180),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def exported(self, row_factory, count: int) -> list[dict]:
        return self.with_repeats([{}, *(row_factory() for _ in range(count))])

    def delivered(self, row_factory, count: int) -> list[dict]:
        rows = [{}, *(row_factory() for _ in range(count))]
        return self.with_repeats(
            [
                {"update_id": n, "delivered_at": self.moment(), **row}
                for n, row in enumerate(rows)
            ]
        )

    def feed(self) -> list[tuple]:
        lines = [("headless.csv", 2, "1,Men"), ("empty.csv", 1, "id,colour")]
        for file_index, header in enumerate(FEED_HEADERS):
            field_counts = self.choices(range(1, 13), k=20)
            records = [
                ",".join(self.choices(FEED_FIELDS, k=count)) for count in field_counts
            ]
            texts = [header, *records, records[0], None, "", "  ", header]
            lines += [
                (f"{file_index}.csv", line_no, text)
                for line_no, text in enumerate(texts, 1)
            ]
        return self.sample(lines, len(lines))


def write_edge_case_exports(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    return write_exports(
        output_dir,
        raw_customer=generator.exported(generator.customer, 150),
        raw_product=generator.exported(generator.product, 60),
        raw_transactions=generator.exported(generator.order, 600),
        customer_updates=generator.delivered(generator.customer, 120),
        transaction_updates=generator.delivered(generator.order, 200),
        product_feed=generator.feed(),
    )
