from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from starloom.plans.landing.exports import load_csv_export
from starloom.plans.landing.extracts import (
    LANDING_TABLE,
    QUARANTINE_TABLE,
    load_extract_files,
)
from starloom.sources import layout
from starloom.sources.csv_files import read_csv, write_csv
from starloom.sources.lines import parse_lines, read_lines
from starloom.sources.seeds import create_seed_table
from tests.support import to_multiset, collect_rows, create_isolated_session

# Synthetic test data: strings that CSV readers often alter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#x",
    "\t",
    "\ufeffx",
    "😞" * 70_000,
]
LINE_BREAKS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "\r\n",
    "a\n\n",
    "a\u2028b",
    "a\x00b",
]


def round_trip_csv(spark, rows, schema: str, output_dir) -> list[tuple]:
    df = create_seed_table(spark, rows, schema)
    write_csv(df.coalesce(2), str(output_dir / "export"))
    return collect_rows(read_csv(spark, str(output_dir / "export"), df.schema))


def test_csv_preserves_edge_case_strings_in_any_column(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + LINE_BREAKS
    rows = [(first, second) for first in texts for second in (first, None, "x")]
    assert to_multiset(
        round_trip_csv(spark, rows, "`a, 'b'` string, `età` string", tmp_path)
    ) == to_multiset(rows)


def test_csv_preserves_nul_in_quoted_field(spark, tmp_path):
    # Synthetic test data: every short combination of NUL and characters that require quoting.
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('\0\n\r",a', repeat=length)
    ]
    rows = list(zip(texts, texts))
    assert to_multiset(
        round_trip_csv(spark, rows, "a string, b string", tmp_path)
    ) == to_multiset(rows)


def test_csv_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    rows = [
        (-(2**63), Decimal("-9999.9"), datetime(2025, 3, 30, 2, 30, 0, 123456)),
        (None, None, None),
    ]
    assert to_multiset(
        round_trip_csv(
            spark, rows, "n bigint, d decimal(5,1), t timestamp_ntz", tmp_path
        )
    ) == to_multiset(rows)


_TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(' ,"\\\n\r\tN#a') | st.characters(codec="utf-8"), max_size=8
)


@settings(max_examples=10)
@given(
    st.lists(
        st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY, _TEXT_STRATEGY),
        min_size=30,
        max_size=60,
    )
)
def test_csv_preserves_arbitrary_strings(spark, tmp_path_factory, rows):
    output_dir = tmp_path_factory.mktemp("csv")
    assert to_multiset(
        round_trip_csv(spark, rows, "a string, b string, c string", output_dir)
    ) == to_multiset(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_generated_csv(spark, tmp_path, line_end):
    lines = [
        "\ufeffprovincia,sigla",
        "Napoli,NA",
        '"Due\nrighe",""',
        "Senza sigla,",
        "",
    ]
    (tmp_path / "province.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path), layout.PROVINCES.schema)
    assert to_multiset(df) == to_multiset(
        [("Napoli", "NA"), ("Due\nrighe", ""), ("Senza sigla", None)]
    )


@pytest.mark.parametrize(
    "text", ["sigla,provincia\nNA,Napoli\n", "provincia,sigla\nNapoli,NA,extra\n"]
)
def test_rejects_export_with_schema_mismatch(warehouse, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv_export(warehouse, str(tmp_path / "bad.csv"), layout.PROVINCES)
    assert warehouse.names() == []


def test_assigns_parse_status_to_each_line(spark):
    # Synthetic test data: most of these lines are intentionally malformed.
    bad_shape = ("bad_shape", None, None)
    bad_number = ("bad_number", None, None)
    cases = {
        " a ,007": ("ok", " a ", 7),
        '"x, ""y""","-3"': ("ok", 'x, "y"', -3),
        '"\\N",\\N': ("ok", None, None),
        ",": ("ok", "", None),
        'NA,""': ("ok", "NA", None),
        **dict.fromkeys(["", "a", "a,1,", 'a"b,1', '"a"b,1', '"a,1'], bad_shape),
        **dict.fromkeys(
            ["a, 1", "a,+1", "a,1.0", "a,-", "a,2147483648", "a,1\n", "name,count"],
            bad_number,
        ),
    }
    lines_df = create_seed_table(spark, [(line,) for line in cases], "line string")
    parsed_df = parse_lines(
        lines_df, "line", StructType.fromDDL("name string, count int")
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == cases


def parse_line_reference(line: str) -> tuple:
    """Parse a two-field CSV line character by character and return (status, name, count)."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    unquoted = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    requoted = ['"' + text.replace('"', '""') + '"' for text in unquoted]
    if len(fields) != 2 or any(
        '"' in field and field != expected for field, expected in zip(fields, requoted)
    ):
        return "bad_shape", None, None
    name, count = [None if text == "\\N" else text for text in unquoted]
    if count and not (count.removeprefix("-").isdigit() and -128 <= int(count) <= 127):
        return "bad_number", None, None
    return "ok", name, int(count) if count else None


def test_parser_matches_reference_on_all_short_lines(spark):
    tokens = ['"', ",", "\\N", "-", "12", "8", " "]
    lines = [
        "".join(sequence)
        for length in range(7)
        for sequence in product(tokens, repeat=length)
    ]
    lines_df = create_seed_table(spark, list(zip(lines)), "line string")
    parsed_df = parse_lines(
        lines_df, "line", StructType.fromDDL("name string, count tinyint")
    )
    assert to_multiset(parsed_df) == to_multiset(
        (line, *parse_line_reference(line)) for line in lines
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for name, line_count in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\n" for number in range(1, line_count + 1))
        )
    lines = collect_rows(
        read_lines(
            create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"}),
            str(tmp_path),
        )
    )
    assert len(lines) == 3002
    assert all(
        line == f"{file.rpartition('/')[2]} {number}" for file, number, line in lines
    )


def test_extract_load_quarantines_raw_malformed_lines_and_is_idempotent(
    warehouse, tmp_path
):
    (tmp_path / "extract.csv").write_text(
        "header\nItalia,furto,Maschi,2020,5\nItalia,furto\n"
    )
    for _ in range(2):
        load_extract_files(warehouse, str(tmp_path / "*.csv"))
    assert [row[1:] for row in collect_rows(warehouse.read(LANDING_TABLE))] == [
        (2, "Italia", "furto", "Maschi", 2020, 5)
    ]
    assert [row[1:] for row in collect_rows(warehouse.read(QUARANTINE_TABLE))] == [
        (3, "bad_shape", "Italia,furto")
    ]
