"""Generator for a small banking dataset covering the edge cases its schemas allow.

All data is synthetic, including the names and the deliberately corrupted text. Keys are skewed so
that about a third of each table's rows share one key, every nullable column has occasional nulls,
and amounts, dates and names have low cardinality so that ties and duplicates are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_bank_dataset

TODAY = date(2026, 4, 1)
CUSTOMERS = 600
ACCOUNTS = 900
TRANSACTIONS = 15_000
LOANS = 700
EVENTS = 6_000

CITIES = [
    "łódź",
    "New Town",
    "Жуково",
    "unknown",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "😀ville",
]
AMOUNTS = [
    "0.00",
    "0.01",
    "5.00",
    "5.00",
    "10.00",
    "-10.00",
    "51.00",
    "2500.00",
    "9999999999.99",
]
INVALID_STRINGS = [
    *[
        "",
        " ",
        "n/a",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "1\n",
        "true",
        "2",
        "٣",
        "9" * 40,
        "x" * 51,
    ],
    *[
        "2025-02-30",
        "0000-01-01",
        "2025-1-1",
        "2025-01-01 ",
        "2025-01-01\n",
        "9999999999.995",
    ],
]
VALID_EDGE_CASES = {
    date: ["0001-01-01", "1582-10-10", "9999-12-31", "2024-02-29"],
    Decimal: ["-0", "007.005", "-0.005", "1.00499999", "999.994"],
}


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> str:
    generator = _RandomDataGenerator(seed)
    return write_bank_dataset(
        data_dir,
        dim_customers=generator.table(generator.customer, CUSTOMERS),
        dim_accounts=generator.table(generator.account, ACCOUNTS),
        fact_transactions=generator.table(generator.transaction, TRANSACTIONS),
        fact_loans=generator.table(generator.loan, LOANS),
        raw_customers=generator.delivery(generator.customer, CUSTOMERS),
        raw_accounts=generator.delivery(generator.account, ACCOUNTS),
        raw_transactions=generator.delivery(generator.transaction, TRANSACTIONS),
        raw_loans=generator.delivery(generator.loan, LOANS),
        transaction_feed=generator.feed(),
    )


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def text(self, *words: str) -> str | None:
        word = self.choice(words)
        dirty_values = [
            word.upper(),
            word.lower(),
            f" {word}  ",
            f"{word}\t",
            f"\xa0{word}",
            "",
            "  ",
        ]
        return self.maybe(self.choice(dirty_values) if self.random() < 0.2 else word)

    def day(self, days_back: int) -> date | None:
        days = self.choice([0, -1, 90, 91, 365, *[self.randrange(-40, days_back)] * 20])
        return self.maybe(TODAY - timedelta(days=days))

    def key(self, count: int) -> int | None:
        """Return a skewed, nullable key: the hot key, another valid key, or an orphan key."""
        return self.maybe(
            1 if self.random() < 0.35 else int(self.random() ** 3 * count * 1.3)
        )

    def amount(self) -> Decimal | None:
        random_amount = Decimal(self.randrange(20_000)) / 100
        return self.maybe(self.choice([Decimal(self.choice(AMOUNTS)), random_amount]))

    def customer(self, customer_id: int | None) -> dict:
        return {
            "customer_id": customer_id,
            "first_name": self.text("Ała", "Ała", "Ała b", "Al😀"),
            "last_name": self.text("".join(self.choices("abé", k=self.randint(1, 6)))),
            "gender": self.maybe(self.choice("fMx ")),
            "birth_date": self.choice(
                [date(1900, 1, 1), self.day(25_000), self.day(25_000)]
            ),
            "city": self.text(*CITIES),
            "customer_segment": self.text("Everyday", "Élite", "Student"),
            "join_date": self.day(900),
            "status": self.text("Active", "Inactive"),
        }

    def account(self, account_id: int | None) -> dict:
        return {
            "account_id": account_id,
            "customer_id": self.key(CUSTOMERS),
            "account_type": self.text("Current", "Saver"),
            "open_date": self.day(1500),
            "close_date": self.choice([None, self.day(600)]),
            "currency": self.maybe(self.choice(["VLT", "vlt", "ORX", " x", ""])),
            "account_status": self.text("Open", "Closed", "Frozen"),
        } | ({"customer_id": 1} if account_id == 1 else {})

    def transaction(self, transaction_id: int | None) -> dict:
        if self.random() < 0.25:
            return {
                "transaction_id": transaction_id,
                "account_id": 1,
                "transaction_date": date(2025, 12, 24),
                "amount": Decimal("5.00"),
                "direction": self.choice(["Out", " out"]),
            }
        return {
            "transaction_id": transaction_id,
            "account_id": self.key(ACCOUNTS),
            "transaction_date": self.day(1000),
            "transaction_type": self.text("Wire", "Card Purchase"),
            "amount": self.amount(),
            "direction": self.text("In", "In", "Out", "Out", "Out", "Hold"),
            "merchant_category": self.text(
                "Books, music", "Crêperies", "Rent", "Energy"
            ),
            "channel": self.text("App", "Online", "Counter"),
            "city": self.text(*CITIES),
            "is_fraud_flag": self.maybe(self.random() < 0.1),
        }

    def loan(self, loan_id: int | None) -> dict:
        return {
            "loan_id": loan_id,
            "customer_id": self.key(CUSTOMERS),
            "loan_type": self.text("Housing", "Vehicle"),
            "loan_amount": self.choice(
                [Decimal("999999999999.99"), *[self.amount()] * 5]
            ),
            "interest_rate": self.maybe(
                Decimal(
                    self.choice(["0", "6.99", "7", "9.99", "10", "-1.01", "999.99"])
                )
            ),
            "start_date": self.day(3000),
            "end_date": self.choice([None, self.day(900), date(2040, 1, 31)]),
            "loan_status": self.text("Active", "Closed", "Overdue"),
            "monthly_installment": self.amount(),
        }

    def table(self, make_row, count: int) -> list[dict]:
        return [make_row(key) for key in self.sample(range(-20, count - 20), count)]

    def delivery(self, make_row, count: int) -> list[dict]:
        rows = []
        for line_no in self.sample(range(count), count):
            key = self.choice(
                [self.key(count), self.key(count), self.randrange(2 * count)]
            )
            values = {
                column: value if column.endswith("_id") else self.as_delivered(value)
                for column, value in make_row(key).items()
            }
            rows.append({"line_no": line_no, **values})
        return rows

    def as_delivered(self, value) -> str | None:
        if self.random() < 0.04:
            return self.choice(INVALID_STRINGS)
        if type(value) in VALID_EDGE_CASES and self.random() < 0.05:
            return self.choice(VALID_EDGE_CASES[type(value)])
        return (
            None
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    def feed(self) -> list[dict]:
        events = []
        for event_id in self.sample(range(EVENTS), EVENTS):
            minutes = self.choice([0, 5 * self.randrange(900), 5 * self.randrange(900)])
            posted_at = datetime(2026, 4, 2) + timedelta(
                minutes=minutes, microseconds=event_id % 2
            )
            delay = timedelta(
                hours=self.choice([0, 0, 24, 70]), microseconds=self.randrange(2)
            )
            key = self.choice(
                [self.key(TRANSACTIONS), self.randrange(2 * TRANSACTIONS)]
            )
            header = {
                "event_id": event_id,
                "posted_at": posted_at,
                "received_at": posted_at + delay,
            }
            events.append(header | self.transaction(key))
        events += self.choices(events, k=EVENTS // 10)
        self.shuffle(events)
        return events
