"""Reading and checking CSV deliveries. All damaged lines here are made up for the tests."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import row_multiset, create_df, write_lines
from tidelake.operators.validation import validate_headers
from tidelake.plans.quarantine import quarantine_change_lines
from tidelake.sources.deliveries import write_snapshot_files
from tidelake.sources.file_formats import CHANGE_CSV, read_snapshot, write_change_files

ROW_SCHEMA = "id STRING, n INT, at TIMESTAMP_NTZ, op STRING"
LINE_SCHEMA = "line_seq BIGINT, table_name STRING, file_name STRING, line_text STRING"
NOON = datetime(2025, 7, 1, 12)


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL(ROW_SCHEMA)


def create_lines_df(spark, lines_by_file: dict[str, list[str]]):
    file_lines = [
        (name, text) for name, lines in lines_by_file.items() for text in lines
    ]
    return create_df(
        spark,
        [(seq, "t", *line) for seq, line in enumerate(file_lines)][::-1],
        LINE_SCHEMA,
    )


def test_parses_fields_by_position_and_nulls_only_invalid_values(
    spark, tmp_path, schema
):
    cases = {
        "plain;+007;2025-07-01 12:00:00;I": ("plain", 7, NOON, "I"),
        '"a;b";"-1";"2025-07-01T12:00:00.5";""': (
            "a;b",
            -1,
            NOON + timedelta(seconds=0.5),
            None,
        ),
        " padded ; 1;2025-07-01 12:00:00;U ": (" padded ", None, NOON, "U "),
        "range;2147483648;2025-02-30 12:00:00;D": ("range", None, None, "D"),
        "shifted;2025-07-01 12:00:00;1000;D": ("shifted", None, None, "D"),
        "fraction;1.0;2025-07-01 24:00:00;D": ("fraction", None, None, "D"),
        "#short;1": ("#short", 1, None, None),
        "long;1;;I;surplus": ("long", 1, None, "I"),
        "commas,1,,I": ("commas,1,,I", None, None, None),
        ";;;": (None, None, None, None),
    }
    write_lines(tmp_path / "file.csv", "", "  ", "op;at;n;id", *cases, "   ")

    assert row_multiset(read_snapshot(spark, str(tmp_path), schema)) == row_multiset(
        list(cases.values())
    )


def test_headers_can_be_enforced(spark, tmp_path, schema):
    write_lines(tmp_path / "file.csv", "n;id;at;op", "1;a;;")

    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        read_snapshot(
            spark, str(tmp_path), schema, options={"enforceSchema": "false"}
        ).collect()


def test_change_files_round_trip(spark, tmp_path, schema):
    ids = [
        "a,b",
        ' say "hi" ',
        "back\\slash",
        '\\"',
        "comma, then \\",
        "#1",
        "ａ😀",
        None,
    ]
    rows = [(row_id, -(2**31), NOON.replace(microsecond=1), "U") for row_id in ids]

    write_change_files(create_df(spark, rows, ROW_SCHEMA), f"{tmp_path}/out")

    assert row_multiset(
        read_snapshot(spark, f"{tmp_path}/out", schema, options=CHANGE_CSV)
    ) == row_multiset(rows)


def test_large_snapshot_file_is_split_without_losing_rows(spark, tmp_path, schema):
    lines_by_file = {
        "long": [" ", "first line", *(f"k{n}" for n in range(50))],
        "short": ["id", "last"],
    }

    write_snapshot_files(
        create_lines_df(spark, lines_by_file), f"{tmp_path}/out", max_lines=10
    )

    assert len(list(Path(tmp_path).rglob("*.txt"))) == 7
    ids = read_snapshot(spark, f"{tmp_path}/out", schema).select("id")
    assert row_multiset(ids) == row_multiset(
        [(text,) for text in [*lines_by_file["long"][2:], "last"]]
    )


def test_headers_are_classified(spark, schema):
    lines_by_file = {
        "ok": ["", 'ID;"n";At', "a;1;", "a;1;"],
        "reordered": ["op;id;n;at"],
        "mismatch": ["id;n;at;at", " "],
        "empty": ["  "],
    }

    report = validate_headers(
        create_lines_df(spark, lines_by_file), {"t": schema}
    ).collect()

    assert {row.file_name: row.status for row in report} == {
        name: name for name in lines_by_file
    }
    assert sum(row.n_data_lines for row in report) == 2


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path, schema):
    valid_lines = ['"a,b",1,2025-07-01 12:00:00,I', "c,,,D"]
    invalid_lines = {
        "Id,n,at,op": ("header", None),
        "a,1,,I,": ("field_count", None),
        '"",x,,i': ("null_key", None),
        "a,x,,i": ("bad_op", None),
        "a,x,soon,U": ("bad_value", "n"),
        "a,1,soon,U": ("bad_value", "at"),
    }
    lines_df = create_lines_df(spark, {"file": [*valid_lines, " ", *invalid_lines]})

    quarantined_rows = quarantine_change_lines(
        lines_df, {"t": schema}, str(tmp_path)
    ).collect()

    assert {
        row.line_text: (row.reason, row.bad_column) for row in quarantined_rows
    } == invalid_lines
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted/t")
    assert row_multiset(accepted_df) == row_multiset(
        [("a,b", 1, NOON, "I"), ("c", None, None, "D")]
    )
