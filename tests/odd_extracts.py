"""Generate small extracts made up mostly of edge cases.

All values are synthetic, including the malformed CSV text. They are sampled from small value
sets so that ties, duplicate keys, nulls and conflicting changes frequently occur together.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidelake.queries.sql import FIELDS, TEXT_FIELDS, TIME_FIELDS

EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59),
    # This half hour falls in New York's daylight saving time gap.
    datetime(2025, 3, 9, 2, 0),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0, 0, 1),
    datetime(2025, 5, 1),
    datetime(2025, 7, 25),
    datetime(2099, 1, 1),
]
FLAGS = [0, 1, 1, 1, 2]
VALUES_BY_COLUMN = {
    "idcliente": [
        "",
        " ",
        "C1",
        "c1 ",
        "é",
        "É",
        "😀",
        "ａ",
        *(f"c{n}" for n in range(70)),
    ],
    "idtransacao": ["", "T1", "t1 ", *(f"t{n}" for n in range(200))],
    "idtransacaoproduto": ["", "L1", *(f"l{n}" for n in range(150))],
    "descsistemaorigem": ["", " app ", "App", "a,b", "a;b", "café", "café", "#1"],
    "idproduto": [-1, *range(11)],
    "qtdeproduto": [-1, 0, 1, 9999],
    "qtdepontos": [-(2**31), -5, 0, 7, 2**31 - 1],
    "vlproduto": [-(2**31), 3, 3, 4, 2**31 - 1],
    "dtcriacao": EDGE_CASE_TIMESTAMPS,
    "dtatualizacao": EDGE_CASE_TIMESTAMPS,
    "op": [*"IIIUUUDD", "u", "X", "U "],
}
CHANGE_TYPES = [
    "insert",
    "insert",
    "delete",
    "update_preimage",
    "update_postimage",
    "INSERT",
]
MALFORMED_VALUES = [
    "x",
    "1.0",
    " 1",
    "1e3",
    "2147483648",
    "2025-02-30 10:00:00",
    "01/07/2025",
    "NULL",
]
BATCHES = [2, 3, 7]
VERSIONS = [0, 0, 1, 3, 6]
FILE_NAMES = ["a.csv", "b c.csv", "_hidden", "x=1/%20+.csv", "007", ""]
ARROW_TYPES = {
    **dict.fromkeys([*TEXT_FIELDS, "_change_type"], pa.string()),
    **dict.fromkeys(["table_name", "file_name", "line_text"], pa.string()),
    **dict.fromkeys(
        [*TIME_FIELDS, "arrived_at", "_commit_timestamp"], pa.timestamp("us")
    ),
    **dict.fromkeys(
        ["change_seq", "feed_seq", "line_seq", "_commit_version"], pa.int64()
    ),
}


def write(output_dir: Path, n_rows: int, seed: int = 0) -> None:
    """Write all twelve extracts, with about ``n_rows`` rows for each source table."""
    generator = _ExtractGenerator(seed)

    def write_extract(
        name: str, columns: list[str], make_row: Callable[[], list], n: int = n_rows
    ) -> None:
        rows = [make_row() for _ in range(n)]
        rows += rows[::10]
        if columns[0].endswith("_seq"):
            rows = [
                [seq, *row]
                for seq, row in zip(generator.sample(range(10 * n), len(rows)), rows)
            ]
        schema = pa.schema(
            (column, ARROW_TYPES.get(column, pa.int32())) for column in columns
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    for table, fields in FIELDS.items():
        cdc_columns = ["change_seq", *fields, "op", "batch_no", "arrived_at"]
        feed_columns = [
            "feed_seq",
            *fields,
            "op",
            "_change_type",
            "_commit_version",
            "_commit_timestamp",
        ]
        write_extract(
            f"{table}_full", fields, lambda: generator.values(fields), n_rows // 2
        )
        write_extract(f"{table}_cdc", cdc_columns, lambda: generator.change(fields))
        write_extract(f"{table}_feed", feed_columns, lambda: generator.image(fields))
    file_columns = ["line_seq", "table_name", "file_name"]
    write_extract(
        "full_load_lines", [*file_columns, "line_text"], generator.snapshot_line
    )
    write_extract(
        "cdc_lines",
        [*file_columns, "batch_no", "line_text"],
        generator.change_line,
        3 * n_rows,
    )
    relay_columns = pq.read_schema(output_dir / "clientes_feed.parquet").names
    write_extract(
        "clientes_relay",
        relay_columns,
        lambda: generator.image(FIELDS["clientes"], [*CHANGE_TYPES, None]),
    )


class _ExtractGenerator(random.Random):
    def values(self, fields: list[str]) -> list:
        return [
            (
                None
                if self.random() < 0.1
                else self.choice(VALUES_BY_COLUMN.get(name, FLAGS))
            )
            for name in fields
        ]

    def change(self, fields: list[str]) -> list:
        arrived_at = datetime(2025, 3, 9) + timedelta(minutes=30 * self.randrange(10))
        return [*self.values([*fields, "op"]), self.choice(BATCHES), arrived_at]

    def image(self, fields: list[str], change_types: list = CHANGE_TYPES) -> list:
        # Limit the number of distinct rows so that feed records often retract rows added by others.
        row = _ExtractGenerator(self.randrange(200)).values([*fields, "op"])
        return [
            *row,
            self.choice(change_types),
            self.choice(VERSIONS),
            self.choice(EDGE_CASE_TIMESTAMPS),
        ]

    def snapshot_line(self) -> list:
        table, file_name = self._file()
        return [table, file_name, self._text(table, ";")]

    def change_line(self) -> list:
        table, file_name = self._file()
        return [table, file_name, self.choice(BATCHES), self._text(table, ",")]

    def _file(self) -> tuple[str, str]:
        return self.choice([*FIELDS] * 5 + ["Clientes"]), self.choice(FILE_NAMES)

    def _text(self, table: str, separator: str) -> str:
        columns = [*FIELDS[table.lower()], "op"]
        values = [self._cell(value, separator) for value in self.values(columns)]
        malformed_rows = [
            [""],
            ["  "],
            [""] * len(columns),
            columns,
            [column.upper() for column in columns[:-1]],
            columns[::-1],
            values[:-1],
            values[:2],
            [*values, "surplus"],
            ["|".join(values).replace('"', "")],
        ]
        return separator.join(
            self.choice(malformed_rows) if self.random() < 0.3 else values
        )

    def _cell(self, value: object, separator: str) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, datetime):
            text = value.isoformat(self.choice(" T"))
        if isinstance(value, int) and value > 0:
            text = self.choice(["", "", "+", "00"]) + text
        if self.random() < 0.05:
            text = self.choice(MALFORMED_VALUES)
        return f'"{text}"' if separator in text or self.random() < 0.1 else text
