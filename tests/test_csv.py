"""Tests for reading CSV files and publishing rankings. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from panelrank.operators.validation import InvalidRankingError
from panelrank.plans.history import load_security_dimension, load_template
from panelrank.queries.backtests import run_metrics_report
from panelrank.queries.loading import ingest_price_files
from panelrank.sources.csv_files import (
    read_price_csv,
    read_ranking_csv,
    read_stock_list_csv,
    read_template_csv,
)
from panelrank.sources.reports import write_ranking
from tests.building import make_cross_section, day

LIST_HEADER = (
    "Name,Universe0,SecuritiesCode,33SectorCode,17SectorCode,NewIndexSeriesSizeCode,"
    "IssuedShares,MarketCapitalization"
)


def write_file(folder: str, text: str, name: str = "input.csv") -> str:
    path = Path(folder, name)
    path.write_bytes(text.encode())
    return str(path)


def list_ranking_files(folder: str) -> list[Path]:
    return sorted(
        [*Path(folder).glob("ranking/*.csv"), *Path(folder).glob("ranking.csv")]
    )


def read_ranking_lines(folder: str) -> list[str]:
    files = [path.read_text().splitlines() for path in list_ranking_files(folder)]
    assert all(lines[0] == "Date,SecuritiesCode,Rank" for lines in files)
    return [line for lines in files for line in lines[1:]]


def test_price_columns_are_resolved_by_name_in_each_file(either_spark, folder):
    write_file(
        folder,
        "\ufeffClose,Note,SecuritiesCode,Date\r\n10.5,x,1,2022-01-03\r\n",
        "a.csv",
    )
    write_file(
        folder,
        'Date,SecuritiesCode,Volume,Target\n\n2022-01-03,"1",1200.0,NaN',
        "b.csv",
    )
    prices = read_price_csv(either_spark, folder).orderBy("row_seq")
    result = prices.select(
        "trade_date", "securities_code", "close_price", "volume", "target_return"
    )
    assert result.collect() == [
        (day(0), 1, 10.5, None, None),
        (day(0), 1, None, 1200, None),
    ]


def test_prices_can_be_read_without_label(spark, folder):
    path = write_file(folder, "Date,SecuritiesCode,Target\n2022-01-03,1,unknown")
    (row,) = read_price_csv(spark, path, with_label=False).collect()
    assert "target_return" not in row
    with pytest.raises(PySparkException, match="invalid Target in .*input.csv"):
        read_price_csv(spark, path).collect()


@pytest.mark.parametrize("read", [read_template_csv, read_price_csv])
def test_invalid_date_raises_even_if_code_column_is_pruned(spark, folder, read):
    path = write_file(folder, "Date,SecuritiesCode\n2021-02-30,1")
    with pytest.raises(PySparkException, match="invalid Date"):
        read(spark, path).select("trade_date").collect()


def test_template_order_is_preserved_across_file_splits(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    codes = [(n * 7919) % 250 for n in range(300)]
    for name, file_codes in (("a.csv", codes[:100]), ("b.csv", codes[100:])):
        lines = [
            "Rank,SecuritiesCode,Date",
            *[f"0,{code},2022-01-03" for code in file_codes],
        ]
        write_file(folder, "\n".join(lines), name)
    template = sorted(load_template(session, folder).collect())
    assert template == [(n, day(0), code, n >= 250) for n, code in enumerate(codes)]


@pytest.mark.parametrize(
    "line", ["2022-02-30,1", "2022-1-3,1", "2022-01-03,1.5", "2022-01-03,"]
)
def test_template_rejects_invalid_dates_and_codes(spark, folder, line):
    with pytest.raises(PySparkException, match="invalid (Date|SecuritiesCode)"):
        read_template_csv(
            spark, write_file(folder, f"Date,SecuritiesCode\n{line}")
        ).collect()


def test_stock_list_handles_quoted_multiline_names(spark, folder):
    lines = [
        LIST_HEADER,
        '"A, ""B""\nC\\",True,1, 050 ,-,３,100,n/a',
        "D,,2,1e2,3.0,,NaN,-1",
    ]
    dimension = load_security_dimension(
        spark, write_file(folder, "\n".join(lines)), folder
    )
    assert sorted(dimension.collect()) == [
        (1, 50.0, None, None, None, 100.0, 1),
        (2, 100.0, 3.0, None, -1.0, None, 0),
    ]


def test_stock_list_rejects_missing_columns_and_non_integer_codes(spark, folder):
    with pytest.raises(ValueError, match="lacks Universe0"):
        read_stock_list_csv(
            spark, write_file(folder, LIST_HEADER.replace("Universe0", "Other"))
        )
    path = write_file(folder, f"{LIST_HEADER}\nA,True,X1,1,1,1,1,1", "codes.csv")
    with pytest.raises(PySparkException, match="invalid SecuritiesCode: X1"):
        read_stock_list_csv(spark, path).collect()


def test_rejected_lines_are_quarantined_with_reason(spark, rough_market, folder):
    prices = ingest_price_files(spark, rough_market, folder, with_label=False)
    assert "target_return" not in prices.columns
    rejected = spark.read.parquet(f"{folder}/rejected_lines").filter(
        "file_id BETWEEN 4 AND 7"
    )
    assert [row[:3] for row in sorted(rejected.collect())] == [
        (4, 4, "invalid Date"),
        (5, 3, "broken quoting"),
        (6, 4, "broken quoting"),
        (6, 5, "broken quoting"),
        (7, 2, "invalid Date"),
        (7, 3, "invalid Volume"),
        (7, 4, "wrong number of fields"),
        (7, 5, "wrong number of fields"),
    ]


def test_rerun_overwrites_ranking_unless_validation_fails(spark, folder):
    def make_ranking(*ranks):
        df = make_cross_section(spark, rank=ranks)
        return df.selectExpr("*", "int(rank) AS rank_no", "row_seq AS template_seq")

    write_ranking(make_ranking(1, 0), folder)
    write_ranking(make_ranking(0), folder)
    with pytest.raises(InvalidRankingError):
        write_ranking(make_ranking(1, 2), folder)
    assert read_ranking_lines(folder) == ["2022-01-03,1,0"]


def test_ranking_file_requires_exact_header(spark, folder):
    with pytest.raises(InvalidRankingError, match="header"):
        read_ranking_csv(
            spark, write_file(folder, "SecuritiesCode,Date,Rank\n1,2022-01-03,0")
        )


def test_metrics_report_nests_checks_and_writes_explicit_nulls(
    spark, rough_market, folder
):
    run_metrics_report(spark, rough_market, folder)
    lines = "".join(
        path.read_text() for path in Path(folder).glob("metrics/*.json")
    ).splitlines()
    (metrics,) = [
        record for record in map(json.loads, lines) if record["model_name"] == "silent"
    ]
    assert metrics["validation_sharpe"] is None and metrics["validation_rmse"] is None
    assert metrics["submission_checks"]["rank_zero_based_per_date"] is True
