"""Tests for reading and writing a single CSV file in parallel, using synthetic edge-case files."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from panelrank.sources.csv_files import (
    index_ranking_csv,
    read_price_csv,
    read_template_csv,
)
from panelrank.sources.csv_records import read_records
from panelrank.sources.reports import write_ranking
from tests.building import make_cross_section, day

REMARKS = (
    "plain",
    "",
    "two\nlines",
    '"\n"',
    "\n\n\n",
    "商事\r\nwith a return\rand another",
    'looks like a record:\n2022-01-03,"x",999,1.0\n2022-01-03,y,998,2.0\n',
    "longer than several splits\n" * 60,
)


def session_with_split_size(spark, n_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_price_file(remarks: list[str], line_ending: str) -> tuple[str, list[tuple]]:
    """Return the CSV text and each record's expected (record number, line number, code, close)."""
    buffer, expected = io.StringIO(), []
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(["Date", "Remark,\nin two lines", "SecuritiesCode", "Close"])
    for record_no, remark in enumerate(remarks, 1):
        buffer.write(line_ending * (record_no % 9 == 0))
        expected.append(
            (record_no, buffer.getvalue().count("\n") + 1, record_no % 7, record_no / 2)
        )
        writer.writerow([day(0), remark, record_no % 7, record_no / 2])
    return buffer.getvalue(), expected


@pytest.mark.parametrize(
    "split_bytes", [211, 1 << 20], ids=["many splits", "one split"]
)
def test_multiline_records_are_parsed_regardless_of_split_boundaries(
    spark, folder, split_bytes
):
    rng, expected = random.Random(5), []
    for file_name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        text, records = make_price_file(
            rng.sample(REMARKS * 2 + REMARKS[:-1] * 4, 44), line_ending
        )
        Path(folder, file_name).write_bytes(text.removesuffix("\r\n").encode())
        expected += [(file_name, *record) for record in records]

    session = session_with_split_size(spark, split_bytes)
    traced_rows = sorted(read_price_csv(session, folder, traced=True).collect())
    assert expected == [
        (
            Path(row.file_path).name,
            row.record_no,
            row.line_no,
            row.securities_code,
            row.close_price,
        )
        for row in traced_rows
    ]
    untraced_rows = sorted(
        read_price_csv(session, folder).select("row_seq", "close_price").collect()
    )
    assert untraced_rows == [(row.row_seq, row.close_price) for row in traced_rows]


def test_record_boundaries_match_sequential_csv_reader(spark, folder):
    text = "".join(random.Random(6).choices('a,"\n', [2, 3, 3, 3], k=6_000))
    Path(folder, "noise.csv").write_text(text)
    reader = csv.reader(io.StringIO(text))
    expected = []
    lines_read = 0
    for fields in reader:
        if fields:
            lines = text.split("\n")[lines_read : reader.line_num]
            expected.append((lines_read + 1, "\n".join(lines)))
        lines_read = reader.line_num
    records_df = read_records(session_with_split_size(spark, 97), folder)
    assert sorted(records_df.select("line_no", "line").collect()) == expected


def test_mid_field_quotes_are_literal_and_quoted_newlines_add_no_keys(spark, folder):
    remarks = [
        '12" wafers',
        '"two\n2022-01-03,x,999\nlines"',
        '8" and 6""',
        '"a ""b"""',
    ] * 10
    lines = [f"{day(0)},{remark},{code}" for code, remark in enumerate(remarks)]
    Path(folder, "a.csv").write_text("\n".join(["Date,Remark,SecuritiesCode", *lines]))
    Path(folder, "b.csv").write_text(f"SecuritiesCode,Date\r\n\r\n40,{day(0)}\r\n")
    session = session_with_split_size(spark, 97)
    price_rows = sorted(read_price_csv(session, folder).collect())
    assert [row.securities_code for row in price_rows] == list(range(41))
    template_rows = sorted(read_template_csv(session, folder).collect())
    assert template_rows == [(code, day(0), code) for code in range(41)]


@pytest.mark.parametrize(
    ("remark", "problem"), [('"open', "broken quoting"), ("one,two", "too many fields")]
)
def test_malformed_template_raises_instead_of_dropping_or_shifting_keys(
    spark, folder, remark, problem
):
    lines = ["Date,SecuritiesCode,Note", f"{day(0)},1,{remark}", f'{day(0)},2,"closed"']
    Path(folder, "keys.csv").write_text("\n".join(lines))
    with pytest.raises(PySparkException, match=f"{problem} in .*keys.csv on line 2"):
        read_template_csv(spark, folder).collect()


def test_unclosed_quote_raises_with_line_number(spark, folder):
    lines = [
        "Date,SecuritiesCode,Note",
        "2022-01-03,1,",
        '2022-01-03,2,"open',
        *["more"] * 20,
    ]
    Path(folder, "prices.csv").write_text("\n".join(lines))
    with pytest.raises(
        PySparkException, match="broken quoting in .*prices.csv on line 3"
    ):
        read_price_csv(spark, folder).collect()
    with pytest.raises(PySparkException, match="record on line 3 has over 10 lines"):
        read_records(spark, folder, max_lines=10).collect()


@pytest.mark.parametrize("text", ["", "Date,SecuritiesCode\n"])
def test_file_without_records_loads_as_empty_dataframe(spark, folder, text):
    Path(folder, "prices.csv").write_text(text)
    assert read_price_csv(spark, folder, traced=True).isEmpty()


@pytest.mark.parametrize("count", [0, 300])
def test_ranking_index_offsets_point_to_line_starts(spark, folder, count):
    df = make_cross_section(spark, rank=[float(n) for n in range(count)])
    ranking_df = df.selectExpr("*", "int(rank) AS rank_no", "-row_seq AS template_seq")
    write_ranking(ranking_df, folder, single_file=True)
    content = Path(folder, "ranking.csv").read_text()
    index_rows = sorted(
        index_ranking_csv(
            session_with_split_size(spark, 500), f"{folder}/ranking.csv"
        ).collect()
    )
    assert [row.line_no for row in index_rows] == list(range(1, count + 1))
    for line_no, offset, date, code, rank in index_rows:
        assert content.startswith(f"\n{date},{code},{rank}\n", offset - 1)
        assert rank == count - line_no
