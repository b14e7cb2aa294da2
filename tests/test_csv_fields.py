"""Tests for CSV field parsing and the size of Spark's generated validation code."""

import csv
import re
from itertools import product

from panelrank.functions.parsing import csv_fields
from panelrank.session import create_local_dataframe
from panelrank.sources.csv_files import read_price_csv


def test_csv_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = ["".join(chars) for n in range(1, 8) for chars in product('é,"', repeat=n)]
    df = create_local_dataframe(spark, zip(lines), "line string")
    actual = dict(df.select("line", csv_fields("line", bare_quotes=True)).collect())
    assert actual == {line: parse_strict(line) for line in lines}


def test_price_validation_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "prices.csv").write_text("Date,SecuritiesCode\n2022-01-03,1\n")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    read_price_csv(session, str(tmp_path / "prices.csv"), traced=True).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
