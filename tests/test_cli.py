"""End-to-end tests for the command-line interface."""

import json

import pandas as pd
import pytest

from panelrank.cli import main
from panelrank.queries.rankings_sql import ENSEMBLE_RANKS
from panelrank.sources.market import FEED, PRICES, STOCK_LIST, SUPPLEMENT, TEMPLATE


def test_query_command_runs_builtin_job_by_name(spark, tiny_market, folder, capsys):
    main(
        [
            "query",
            "backtests.reversal_backtest",
            "--data",
            tiny_market,
            "--output",
            folder,
        ]
    )
    assert "spread_return" in capsys.readouterr().out
    assert spark.read.json(f"{folder}/metrics").first().n_days == (
        spark.read.parquet(f"{folder}/result").count()
    )
    with pytest.raises(SystemExit):
        main(["query", "backtests.unknown", "--data", tiny_market])
