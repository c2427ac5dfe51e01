"""A small edge-case dataset with many nulls, ties, duplicates, boundary values and one hot key.

All values, including the corrupted lines and bytes, are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingyard.sources.tables import SCHEMAS

ORDER_SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_regionkey int",
    "customer": "c_custkey bigint, c_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
}

HOT_ITEM = "PA17C0DE21"
CATEGORIES = (
    ["Books"] * 8 + ["Tools"] * 5 + [None, None, "", "books", "Books ", "\\N", "a\tb"]
)
CATEGORIES += ["a\\tb", "a\nb\r", "\\", "Café", "Café", "100%"]
KNOWN_ITEMS = [HOT_ITEM, "PA", "P2", "P4￿", "P4\U0001f600", "P5", "pa", "", "same"]
KNOWN_ITEMS += [f"P{n:02d}" for n in range(24)]
ITEMS = [HOT_ITEM] * 16 + KNOWN_ITEMS[:-3] + [None, None, "unlisted"]
KNOWN_REVIEWERS = ["U0", "u0", "", "same", "￿", "\U0001f600"] + [
    f"U{n}" for n in range(1, 25)
]
REVIEWERS = ["U0"] * 14 + KNOWN_REVIEWERS[:-2] + [None, None, "stranger"]
FINITE_RATINGS = [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 5.0]
FINITE_RATINGS += [1.5, 2.5, 4.25, 0.0, -1.0, 10.0, None]
TEXTS = [
    None,
    "",
    " ",
    "\\N",
    "NULL",
    "#not a comment",
    "Great book, great READ",
    "good good good book",
    "NonREFUNDable\tand\x0bbroken",
    'she said "no",\r\nthen\rleft\n',
    '  back\\slash\\ \\" end\\',
    "Über gut 10½ ٣ \U0001f600",
    "﻿marked \x00 text",
    'a\x00"b\x00\x00',
]
ATTRS = [
    None,
    "",
    "{}",
    '{"photos": 0}',
    '{"photos": 3}',
    '{"photos": -2}',
    '{"photos": "3"}',
]
ATTRS += [
    '{"photos": 2.0}',
    '{"photos": 1e1}',
    '{"photos": 2147483647}',
    '{"photos": 2147483648}',
]
ATTRS += ['{"Photos": 1}', '{"a": {"photos": 1}}', '[{"photos": 1}]']
ATTRS += ['{"photos": 1} x', '{"photos":']
MALFORMED_LINES = [
    "",
    " \t",
    "{bad",
    "null",
    "42",
    '"text"',
    "[{}]",
    "{}{}",
    "{},{}",
    "{}]",
    "{} x",
]
MALFORMED_LINES += [
    "{'rating': 1}",
    '{"rating": "4.0"}',
    '{"rating": ""}',
    '{"rating": true}',
]
MALFORMED_LINES += [
    '{"rating": "NaN"}',
    '{"rating": [5], "item": "P2"}',
    '{"review_id": 1.0}',
]
MALFORMED_LINES += [
    '{"review_id": "1"}',
    '{"review_id": 9223372036854775808}',
    '{"category": 5}',
]
MALFORMED_LINES += [
    '{"item": {"a": 1}}',
    '{"text": ["a"]}',
    '{"reviewer": false}',
    '{"ts": 1700000000}',
]
MALFORMED_LINES += [
    '{"ts": "2023-02-30T00:00:00Z"}',
    '{"ts": "2023-02-01"}',
    '{"text": -1.5e-3}',
]
MALFORMED_LINES += [
    '{"ts": "2023-02-01T00:00:00"}',
    '{"ts": "2023-02-01 00:00:00Z"}',
    '{"ts": ""}',
]
VALID_EDGE_CASE_LINES = [
    "{}",
    ' {"rating": 4} \r',
    '{"category": "5", "text": "[1]", "item": "true"}',
]
VALID_EDGE_CASE_LINES += [
    '{"Rating": "x", "r\\u0061ting": 2e0, "more": {"rating": "x"}, "": [null]}'
]
VALID_EDGE_CASE_LINES += [
    '{"ts": "2021-12-31T23:30:00-01:00", "review_id": -9223372036854775808}'
]
FILE_NAMES = [
    "a.json",
    "a.json",
    "b c+d%20.json",
    "_hidden",
    ".dot",
    "x.gz",
    "é:[1]*",
    "A.json",
]
FILE_NAMES += ["", "n" * 200 + ".json", "é" * 200]
OFFERS = [
    None,
    None,
    b"",
    b"{}",
    b"\xff",
    b'{"price": 24.29, "stock": 11}',
    b'{"price": 3}',
]
OFFERS += [b'{"price": "n/a", "stock": 1}', b'{"stock": 1.5}', b'{"price": 1e9}']
CELL_COLUMNS = [
    "info:title",
    "info:brand",
    "info:price",
    "offer:stock",
    "stars:U0",
    "stars:",
]
CELL_VALUES = [
    None,
    "",
    "n/a",
    "12,50",
    "1.5",
    "1.50",
    "007.25",
    "123456789.00",
    "3.00\n",
    "42",
]
CELL_VALUES += ["1234567890", "٣", "Acme", "acme "]

_BASE_TIMESTAMPS = [
    "2024-01-01",
    "2024-03-10T10:00",
    "2024-07-01",
    "2024-07-01",
    "2024-07-20",
]
_BASE_TIMESTAMPS += [
    "2024-08-17",
    "2024-10-01",
    "2024-11-03T09:00",
    "2025-01-01",
    "1969-12-31",
]
_OFFSETS_MICROS = [
    0,
    0,
    0,
    1,
    -1,
    1_800_000_000,
    3_600_000_000,
    3_600_000_001,
    86_400_000_000,
]
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to the data directory as Parquet; omitted tables are written empty."""
    for name, ddl in (SCHEMAS | ORDER_SCHEMAS).items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_arrow_table(rows: list, ddl: str) -> pa.Table:
    """Build an Arrow table with the given schema from tuples or dicts; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


class EdgeCaseRowGenerator:
    """Generates rows for every table by sampling the value lists above."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._review_ids = [
            -(2**63),
            -5,
            0,
            2**53,
            2**53 + 1,
            2**63 - 1,
            *range(1, 500),
        ]

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of all tables, keyed by table name."""
        pick = self._pick
        return {
            "reviews": self._with_copies([self._review(n) for n in self._review_ids]),
            "review_lines": [
                (n, pick(FILE_NAMES), line) for n, line in enumerate(self._lines())
            ],
            "review_votes": self._with_copies([self._vote(n) for n in range(400)]),
            "review_changes": self._with_copies([self._change(n) for n in range(200)]),
            "reviewers": [
                (
                    reviewer,
                    pick(["Ann", None]),
                    pick(["North", "north", None]),
                    self._maybe_instant(),
                )
                for reviewer in KNOWN_REVIEWERS
            ],
            "products": self._with_copies(
                [self._product(item) for item in KNOWN_ITEMS]
            ),
            "category_nodes": self._nodes(),
            "topic_messages": self._messages(),
            "offset_ranges": [self._range(n) for n in range(60)],
            "cell_log": [self._cell_entry(n) for n in range(500)],
            "cell_changes": [
                (*self._cell_entry(n), pick([1, 2, 3, 4])) for n in range(200)
            ],
            "events": self._with_copies([self._event(n) for n in range(200)]),
            "region": [(0, "EAST"), (1, "WEST"), (2, "VOID"), (3, "IDLE")],
            "nation": [(0, 0), (1, 1), (2, 2), (3, None)],
            "customer": [(1, 0), (2, 1), (3, 2), (4, 3), (5, None)],
            "orders": [
                (1, 1, 2.5),
                (2, 1, None),
                (3, 2, math.nan),
                (4, 3, None),
                (5, None, 1.0),
            ],
        }

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        all_rows = (
            rows
            + self._random.choices(rows, k=len(rows) // 10)
            + [rows[7]] * (len(rows) // 4)
        )
        return self._random.sample(all_rows, len(all_rows))

    def _instant(self) -> datetime:
        base_ts = datetime.fromisoformat(self._pick(_BASE_TIMESTAMPS)).replace(
            tzinfo=UTC
        )
        return base_ts + timedelta(microseconds=self._pick(_OFFSETS_MICROS))

    def _maybe_instant(self) -> datetime | None:
        return self._instant() if self._random.random() < 0.93 else None

    def _body(self, ratings: list = FINITE_RATINGS) -> tuple:
        pick, ts = self._pick, self._maybe_instant()
        return (
            pick(CATEGORIES),
            pick(ratings),
            pick(REVIEWERS),
            pick(ITEMS),
            ts,
            pick(TEXTS),
        )

    def _review(self, review_id: int) -> tuple:
        body = self._body([math.nan] if review_id in (3, 4) else FINITE_RATINGS)
        verified = self._pick([True, True, False, None])
        return review_id, *body, verified, self._pick(ATTRS), self._instant()

    def _some_review_id(self) -> int:
        return self._pick(
            [1, 2, self._pick(self._review_ids), self._random.randrange(490, 510)]
        )

    def _vote(self, vote_id: int) -> tuple:
        helpful = self._pick([True, True, False, None])
        return (
            vote_id,
            self._some_review_id(),
            self._pick(REVIEWERS),
            helpful,
            self._maybe_instant(),
        )

    def _change(self, change_id: int) -> tuple:
        op = self._pick(["U", "U", "D", "d"])
        return change_id, self._some_review_id(), op, self._instant(), *self._body()

    def _record(self) -> str:
        field_names = (
            "review_id",
            "category",
            "rating",
            "reviewer",
            "item",
            "ts",
            "text",
        )
        record = dict(zip(field_names, (self._pick([None, *range(20)]), *self._body())))
        ensure_ascii = self._pick([True, False])
        return json.dumps(record, default=datetime.isoformat, ensure_ascii=ensure_ascii)

    def _lines(self) -> list[str]:
        lines = (
            [self._record() for _ in range(150)]
            + MALFORMED_LINES
            + VALID_EDGE_CASE_LINES
        )
        return self._random.sample(lines, len(lines)) + lines[:10]

    def _messages(self) -> list[tuple]:
        invalid_payloads = [
            None,
            b"",
            b"\xff\xfe{}",
            b'{"text": "\xc3"}',
            b'{"text": "\xed\xa0\x80"}',
        ]
        batches = [
            "\n".join(self._random.sample(self._lines(), 12)) + "\n" for _ in range(8)
        ]
        records = [*self._lines(), '{\n"rating": 3\n}']
        payloads_by_topic = {
            "reviews": [record.encode() for record in records] + invalid_payloads,
            "review_batches": [batch.encode() for batch in batches] + invalid_payloads,
            "catalog": [self._pick(OFFERS) for _ in range(120)],
            "Reviews": [b"{}"],
        }
        offsets = [*range(-3, 70), *range(65_530, 65_545), 2**40]
        positions = [
            (partition, offset) for partition in range(3) for offset in offsets
        ]
        keys = [None, b"", b"\xff", b"\xfe", b"P2", b"p2"] * 3 + [
            b"P%02d" % n for n in range(16)
        ]
        return [
            (offset, topic, partition, self._pick(keys), value, self._instant(), 0)
            for topic, payloads in payloads_by_topic.items()
            for value, (partition, offset) in zip(
                payloads, self._random.sample(positions, len(payloads))
            )
        ]

    def _range(self, range_id: int) -> tuple:
        pick = self._pick
        bounds = [None, -(2**63), -1, 0, 10, 11, 40, 64, 65_536, 2**63 - 1]
        topic = pick(["reviews", "reviews", "catalog", "missing"])
        return (
            range_id,
            pick(["a", "A", "b"]),
            topic,
            pick([0, 1, 7]),
            pick(bounds),
            pick(bounds),
        )

    def _product(self, item: str) -> tuple:
        pick = self._pick
        related_items = pick(
            [None, [], [item, None], [pick(ITEMS)] * 2, [pick(KNOWN_ITEMS), "unlisted"]]
        )
        node_id = pick([None, 999, *range(1, 25)])
        price = pick([None, Decimal("0.10"), Decimal("99999999.99"), Decimal("20.00")])
        return (
            item,
            pick(TEXTS),
            pick([None, "", "Acme", "acme "]),
            node_id,
            price,
            related_items,
        )

    def _nodes(self) -> list[tuple]:
        chain = [(1, None), *((n, n - 1) for n in range(2, 19))]
        unrooted = [(19, 20), (20, 21), (21, 19), (22, 21), (23, 23), (24, 999)]
        return [(node, parent, f"node {node % 3}") for node, parent in chain + unrooted]

    def _cell_entry(self, seq_id: int) -> tuple:
        pick = self._pick
        column = pick(CELL_COLUMNS)
        family, qualifier = pick([column, column, "offer:price"]).split(":")
        version = (self._instant() - _EPOCH) // timedelta(microseconds=1)
        op = pick(["P", "P", "P", "D", "d"])
        return (
            seq_id,
            pick(ITEMS) or "é",
            family,
            qualifier,
            version,
            pick(CELL_VALUES),
            op,
        )

    def _event(self, index: int) -> tuple:
        pick, ts = self._pick, self._maybe_instant()
        # Shift so that some timestamps fall into daylight saving time gaps or overlaps.
        local_ts = ts and ts.replace(tzinfo=None) - timedelta(hours=8, minutes=15)
        event_type = pick(["view", "view", "purchase", "purchase", "View", None])
        return (
            index // 2,
            local_ts,
            pick([1, 1, 2, None]),
            event_type,
            pick([None, 1.5]),
            "{}",
        )
