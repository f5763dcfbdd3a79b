"""Generate small tables full of edge cases: nulls, ties, duplicates, hot keys and malformed text.

All data, including card and personal data, is synthetic. Timestamps cluster around
2024-03-10 02:30, which falls in a daylight saving gap in the test session's time zone.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txflow.records.retail import HEADER
from txflow.records.trips import TRIP_SCHEMA
from txflow.sources.lines import LINE_SCHEMA
from txflow.sources.topics import MESSAGE_SCHEMA

SCHEMAS = {
    "card_messages": MESSAGE_SCHEMA,
    "card_ledger": "txn_number string, card_type string, amount double, account_number string, "
    "expiry timestamp_ntz, transaction_time timestamp_ntz",
    "taxi_lines": f"{LINE_SCHEMA}, landed_at timestamp_ntz",
    "taxi_trips": f"trip_id bigint, {TRIP_SCHEMA}",
    "retail_lines": f"{LINE_SCHEMA}, landed_at timestamp_ntz",
    "retail_transactions": "customer_id string, trans_date string, tran_amount double",
    "student_scores": "student_name string, email string, subject_name string, score int, "
    "country string",
    "subjects": "subject_name string, is_stem boolean",
    "employees": "employee_name string, age int, salary int",
    "dogs": "seq_no bigint, dog_name string, age int, has_current_shots boolean",
    "credit_scores": "applicant_id bigint, score int",
    "credit_requests": "request_id bigint, applicant_id bigint",
    "documents": "doc_id bigint, text string, lang string",
    "benchmark": "item_id bigint, text string",
    "events": "event_id bigint, event_type string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2024, 3, 9, 22)
EDGE_CASE_NUMBERS = [
    *[
        "7.",
        ".5",
        "1e3",
        "64d",
        "5F",
        "+100",
        "100.00",
        "-0",
        "2e7",
        "5e-4",
        "\t8 ",
        "\x019",
    ],
    *["NaN", "-NaN", "Infinity", "-Infinity", "1e999"],
    *["nan", "inf", "INFINITY", "64q", "", " ", ".", "1e", "1 2"],
    *["\xa07", "\x7f7", "\u0663", "1_0"],
]
EDGE_CASE_INTEGERS = [
    *["+7", "007", " 7\t", "-2147483648"],
    *["2147483648", "1.0", "", "\x7f7", "\uff17", "1e1"],
]
EDGE_CASE_TIMESTAMPS = [
    *["0001-01-01 00:10:00", "1582-10-10 12:00:00"],
    *["2037-01-01 00:00:00", "\t2024-02-29 23:59:59 "],
    *[
        "0000-01-01 00:00:00",
        "2023-02-29 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
    ],
    *[
        "2024-3-10 10:00:00",
        "2024-03-10",
        "2024-03-10 10:00:00.0",
        "2024-03-10\n10:00:00",
        " ",
    ],
]
RETAIL_DATES = [
    "15-Jan-22",
    "31-Dec-22",
    "01-jan-23",
    "09-MAR-23",
    "29-Feb-24",
    "10-Mar-24",
]
EDGE_CASE_DATES = [
    *["29-Feb-23", "1-Jan-23", "01-Foo-23", "01-Jan-2023", " 01-Jan-23", "01-Jan-23\n"],
    *["00-Jan-23", "01-Jan-", "--23", "01-Jan-23--", "01-Jan-99", "01-Jan-00"],
    *["01-\u017fep-23", "2023/01/01", ""],
]
NAMES = ["Ann", "ann", " Ann", "", None, "\xc9mile", "E\N{COMBINING ACUTE ACCENT}mile"]
NAMES += ["\uff3a", "\U0001d4b5", "null"]
EMAILS = [
    *["a@b.org", "A@B.ORG"],
    *["a@b.org\n", " a@b.org", "a@b.c", "\xe9@b.org", "a@@b.org", "", None],
]
TEXTS = [
    *[
        None,
        "",
        "\n",
        "a\r",
        "\r\n\r\n",
        "***",
        " foo bar! ",
        "Hello, hello\rWORLD_1\r\nworld_1",
    ],
    *["\ufeffmark", "\ufeff", "\xc9tion dans", "\u212aelvin \u0130"],
    "\U0001f600\U0001f600\xe9\x00",
]


class RowGenerator(random.Random):
    """Generate random rows for each test table."""

    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self):
        minutes = 5 * self.randrange(120)
        seconds = self.choice([0, 0, 1, 59])
        return START + timedelta(minutes=minutes, seconds=seconds)

    def amount(self):
        typical_amount = self.choice(
            [100.0, self.randrange(1, 600) / 4, self.randrange(1, 40)]
        )
        return self.mostly(
            typical_amount, [None, nan, inf, -inf, 0.0, -0.0, -25.5, 1e6]
        )

    def account(self):
        return self.mostly(
            self.choice(["x1", f"x{self.randrange(25)}"]), ["X1", ""], 0.05
        )

    def damaged(self, fields):
        line = ",".join(fields)
        return self.mostly(
            line, [line + ",,", line + ",x", line + ", ", line[:20], "", ",,,"], 0.1
        )

    def card_messages(self):
        rows = []
        for message_id in self.sample(range(-50, 5000), 700):
            fields = [
                self.mostly(str(self.randrange(300)), ["", " 7 ", "07"], 0.05),
                self.mostly("JADE", ["jade", "", " AMBER\n"], 0.4),
                self.mostly(str(self.randrange(1, 800) / 4), EDGE_CASE_NUMBERS),
                self.account(),
                self.mostly("2027-01-31T23:59:59", ["", "2027-01-31 23:59:59"]),
                self.mostly(str(self.time()), EDGE_CASE_TIMESTAMPS).replace(
                    " ", "T", 1
                ),
            ]
            recent_values = [row[2] for row in rows[-20:]]
            value = self.mostly(self.damaged(fields), [None, *recent_values])
            rows.append(
                (message_id, self.mostly(fields[3], [None]), value, self.time())
            )
        return rows

    def card_ledger(self):
        return [
            (
                str(txn_number),
                self.mostly("JADE", ["jade", "", None], 0.3),
                self.amount(),
                self.mostly(self.account(), [None], 0.05),
                self.mostly(self.time(), [None]),
                self.mostly(
                    self.time() - timedelta(days=self.choice([0, 0, 31, 95])), [None]
                ),
            )
            for txn_number in range(200, 700)
        ]

    def trip(self):
        pickup = self.time() - timedelta(days=self.choice([0, 0, 0, 14, 50]))
        zones = [self.choice([7, self.randrange(14)]), self.randrange(3, 16)]
        dropoff = pickup + timedelta(minutes=self.choice([-5, 0, 7.5, 30, 65]))
        fare = self.randrange(3, 60)
        tip = self.choice([0, 1.5])
        charges = [
            fare,
            0.5,
            0.5,
            tip,
            0,
            0.25,
            self.mostly(fare + tip + 1.25, [-3, 9.99]),
        ]
        trip_fields = [
            self.choice("12"),
            pickup,
            dropoff,
            "N",
            1,
            *zones,
            1,
            self.randrange(40) / 4,
        ]
        return [*trip_fields, *charges, self.choice([1, 2]), 1, 0]

    def taxi_trips(self, trips):
        edge_cases = (
            [[None]] * 8 + [[None, nan, inf, -inf]] * 8 + [[None], [None], [None, nan]]
        )
        return [
            (
                trip_id,
                *[
                    self.mostly(value, cases, 0.03)
                    for value, cases in zip(trip, edge_cases)
                ],
            )
            for trip_id, trip in enumerate(trips + trips[:30])
        ]

    def damaged_trip_line(self, trip):
        fields = [str(value) for value in [*trip[:14], "", *trip[14:]]]
        edge_cases = [
            ["", " VendorID "],
            EDGE_CASE_TIMESTAMPS,
            EDGE_CASE_TIMESTAMPS,
            ["", "\xa0"],
            *[EDGE_CASE_INTEGERS] * 4,
        ]
        edge_cases += [
            *[EDGE_CASE_NUMBERS] * 9,
            EDGE_CASE_INTEGERS,
            EDGE_CASE_INTEGERS,
            EDGE_CASE_NUMBERS,
        ]
        line = self.damaged(
            [
                self.mostly(field, cases, 0.03)
                for field, cases in zip(fields, edge_cases)
            ]
        )
        return self.mostly(line, ["VendorID,pickup", "\ufeffVendorID,pickup"], 0.03)

    def retail_line(self):
        customer_id = self.mostly(f"C{self.randrange(9)}", ["", " ", " C1", "\xa0"])
        amount = self.mostly(str(self.randrange(90, 110)), EDGE_CASE_NUMBERS)
        line = self.damaged(
            [
                customer_id,
                self.mostly(self.choice(RETAIL_DATES), EDGE_CASE_DATES),
                amount,
            ]
        )
        return self.mostly(
            line, [HEADER, "\ufeff" + HEADER, HEADER + " ", "a\r", "a\r\nb"], 0.05
        )

    def as_files(self, lines):
        rows = []
        while lines:
            line_count = self.choice([1, 2, 3, 4, 5, 6, 120])
            template = self.choice(["{}.csv", "a b+%20{}.csv", "_{}[*].csv", "\xe9/{}"])
            file_name = template.format(len(rows))
            landed_at = self.time() + timedelta(hours=9)
            rows += [
                (file_name, line_no, line, landed_at)
                for line_no, line in enumerate(lines[:line_count], 1)
            ]
            lines = lines[line_count:]
        return self.sample(rows, len(rows))

    def purchase(self):
        customer_id = self.mostly(
            self.choice(["C1", f"C{self.randrange(60)}"]), [None, "", "c1"]
        )
        return (
            customer_id,
            self.mostly(self.choice(RETAIL_DATES), [None, *EDGE_CASE_DATES]),
            self.amount(),
        )

    def rows_of(self, count, *column_choices):
        return [
            tuple(self.choice(values) for values in column_choices)
            for _ in range(count)
        ]


def make_trip_line(pickup: str, zone: object = 7, total: object = 10) -> str:
    """Return a CSV line for a trip with a fare of 5.5, paid by card."""
    return f"2,{pickup},{pickup},N,1,{zone},9,1,1.5,5.5,0,0.5,0,0,,0.3,{total},1,1,0"


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every test table, keyed by table name."""
    generator = RowGenerator(seed)
    trips = [generator.trip() for _ in range(700)]
    subjects = [
        ("Math", True),
        ("Law", False),
        ("Logic", None),
        ("Optics", True),
        ("", True),
    ]
    scores = [None, -5, 50, 51, 100, 2**31 - 1]
    return {
        "card_messages": generator.card_messages(),
        "card_ledger": generator.card_ledger(),
        "taxi_lines": generator.as_files(
            [generator.damaged_trip_line(trip) for trip in trips[300:] * 2]
        ),
        "taxi_trips": generator.taxi_trips(trips[:400]),
        "retail_lines": generator.as_files(
            [generator.retail_line() for _ in range(900)]
        ),
        "retail_transactions": [generator.purchase() for _ in range(500)],
        "student_scores": generator.rows_of(
            400,
            NAMES,
            EMAILS,
            ["Math", "math", "Law", "", None],
            scores,
            ["Veldrania", "", None],
        ),
        "subjects": subjects,
        "employees": generator.rows_of(
            300, NAMES, [None, 30, 31], [None, 0, 2**31 - 1]
        ),
        "dogs": [
            (
                seq_no,
                "Rex",
                generator.choice([None, *range(15)]),
                generator.choice([True, True, False, None]),
            )
            for seq_no in generator.sample(range(-(2**62), 2**62 - 1), 2500)
        ],
        "credit_scores": [
            (applicant_id, generator.choice([None, 599, 600, 850]))
            for applicant_id in range(40)
        ],
        "credit_requests": generator.rows_of(
            300, range(60), [None, *[3] * 25, *range(10, 50)]
        ),
        "documents": [
            (doc_id, text, generator.choice(["en", "EN", None]))
            for doc_id, text in enumerate(TEXTS * 2)
        ],
        "benchmark": [(1, "HELLO unseen hello"), (2, None), (3, "elvin")],
        "events": generator.rows_of(50, range(20), ["view", "View", " ", "", None]),
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema for `table_name`."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to `folder` as three Parquet files, including tables with no rows."""
    for table_name in SCHEMAS:
        for part in range(3):
            rows = rows_by_table.get(table_name, [])[part::3]
            write_table(
                folder / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(folder)
