import random

import pytest

from tests.support import assert_same_rows, create_df, session_settings
from tradeflow import schemas
from tradeflow.columns import NAME, TONNES
from tradeflow.jobs.loading import load_deliveries
from tradeflow.operators import deliveries
from tradeflow.sources.lines import read_numbered_lines


def make_csv_line(year="2015", name='"g1 a"', tonnes="1.5", kg="NA"):
    return f'{year},"HS12",food,AAA,NA,"","NA",{name},x,{tonnes},{kg}'


# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_OUTCOMES = {
    make_csv_line(): "accepted",
    make_csv_line(year='"7"', tonnes="-.5E+3", kg='"29."'): "accepted",
    make_csv_line(year="", tonnes='""', kg=""): "accepted",
    make_csv_line(name='"' + 'long, ""text"" ' * 20_000 + '"'): "accepted",
    "": "skipped",
    "year": "skipped",
    '"year","hs_ver': "skipped",
    " ": "field_count",
    '"year': "field_count",
    make_csv_line(kg='"1'): "field_count",
    make_csv_line() + ',"': "field_count",
    make_csv_line() + ",": "field_count",
    make_csv_line(name='5" fin'): "field_count",
    make_csv_line(name='"ray" fin'): "field_count",
    make_csv_line(year="yearly"): "year",
    make_csv_line(year="12345", tonnes="x"): "year",
    make_csv_line(year="+201"): "year",
    make_csv_line(year="２０１５"): "year",
    **{
        make_csv_line(tonnes=text): "quantity"
        for text in (" 1", "1d", "NaN", "Inf", "0x1", ".", "1e", '"1,5"')
    },
}


def parse_csv_lines(spark, lines):
    rows = [(line_id, "a.csv", line_id + 1, line) for line_id, line in enumerate(lines)]
    return deliveries.parse_lines(create_df(spark, schemas.FLOW_CSV_LINES, rows))


def test_lines_are_classified_by_first_matching_rule(spark):
    parsed_rows = parse_csv_lines(spark, EXPECTED_OUTCOMES).collect()
    assert {
        row.line_text: row.reason or row.outcome for row in parsed_rows
    } == EXPECTED_OUTCOMES


def test_parser_preserves_string_values(spark):
    names = {
        " A b ": " A b ",
        '"a, ""séché"""': 'a, "séché"',
        '""""': '"',
        'a"b"c': 'a"b"c',
        "\\": "\\",
    }
    accepted_df = deliveries.accepted_rows(
        parse_csv_lines(spark, [make_csv_line(name=name) for name in names])
    )
    assert_same_rows(
        accepted_df.drop("line_id", "file_name"),
        [
            (2015, "HS12", "food", "AAA", None, None, None, name, "x", 1.5, None)
            for name in names.values()
        ],
    )


def test_random_quoted_strings_round_trip(spark):
    rng = random.Random(4)
    lengths = [*range(1, 7)] * 100 + [*range(60, 300), 1_100_000]
    names = ["".join(rng.choices(" ,\"\\\t#'aé魚🦈", k=length)) for length in lengths]
    parsed_df = parse_csv_lines(
        spark,
        [make_csv_line(name='"' + name.replace('"', '""') + '"') for name in names],
    )
    assert_same_rows(
        parsed_df.select("line_id", NAME, TONNES),
        [(*indexed_name, 1.5) for indexed_name in enumerate(names)],
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quarantine_reports_file_and_line_number_across_input_splits(
    spark, tmp_path, workspace, ending
):
    lines = [
        "year,rest",
        *(make_csv_line() if n % 9 else f"cut off {n}" for n in range(2, 200)),
        "",
        "end",
    ]
    (tmp_path / "in").mkdir()
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / "in" / file_name).write_bytes(ending.join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_numbered_lines(spark, str(tmp_path / "in"))
    assert load_deliveries(lines_df, workspace).count() == 2 * lines.count(
        make_csv_line()
    )
    malformed_lines = [*((n, f"cut off {n}") for n in range(9, 200, 9)), (201, "end")]
    assert_same_rows(
        deliveries.rejected_lines(workspace.table("deliveries").read()).drop("line_id"),
        [
            (file_name, *line, "field_count")
            for file_name in ("a.csv", "b.csv")
            for line in malformed_lines
        ],
    )
