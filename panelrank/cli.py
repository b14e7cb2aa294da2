"""Commands for importing CSV files, the batch run, daily serving and the ready-made jobs."""

import argparse
import datetime
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.models.presets import (
    COHORT,
    FALLBACK,
    FALLBACK_FINAL,
    PRIMARY,
    PRIMARY_FINAL,
)
from panelrank.operators.splits import HOLDOUT_DAYS, SEED
from panelrank.plans.baseline import RunOptions, run_baseline
from panelrank.plans.history import HISTORY_CUTOFF, get_history_before, import_csv
from panelrank.plans.saved_models import serving_model_folder
from panelrank.session import build_session
from panelrank.sources.market import (
    FEED,
    PRICES,
    SCHEMAS,
    STOCK_LIST,
    SUPPLEMENT,
    TEMPLATE,
    MarketTables,
)
from panelrank.storage import write_table
from panelrank.streaming.landing import Landing
from panelrank.streaming.pairing import (
    TEMPLATE_FEED_SCHEMA,
    PairedRanking,
    union_streams,
)
from panelrank.streaming.rankings import EnsembleRanking

_CSV_TABLES = (PRICES, STOCK_LIST, SUPPLEMENT, FEED, TEMPLATE)
_PRESETS = {"primary": (PRIMARY, PRIMARY_FINAL), "fallback": (FALLBACK, FALLBACK_FINAL)}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelrank").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    arguments.command(MarketTables(spark, arguments.data), arguments)


def _run_import(market: MarketTables, arguments: argparse.Namespace) -> None:
    for table in _CSV_TABLES:
        if path := getattr(arguments, table):
            import_csv(market, table, path)


def _run_baseline(market: MarketTables, arguments: argparse.Namespace) -> None:
    validation_preset, final_preset = _PRESETS[arguments.preset]
    options = RunOptions(
        holdout_days=arguments.holdout_days,
        seed=arguments.seed,
        row_cap=arguments.row_cap,
        validation_preset=validation_preset,
        final_preset=final_preset,
        strict=arguments.strict,
        single_file=arguments.single_file,
        round_limit=arguments.round_limit,
    )
    run_baseline(market.spark, market.folder, arguments.output, options).metrics.show(
        vertical=True
    )


def _run_serve(market: MarketTables, arguments: argparse.Namespace) -> None:
    history = get_history_before(market, arguments.first_day, cutoff=None)
    model_dir = f"{arguments.output}/model"
    preset = COHORT.limited_to(arguments.round_limit)
    serving_model_folder(market, model_dir, preset, arguments.adjacent_rows)
    job = EnsembleRanking(
        market,
        arguments.output,
        model_dir,
        history,
        arguments.cutoff,
        arguments.adjacent_rows,
    )
    feed = Landing(market.spark, arguments.landing, SCHEMAS[FEED]).stream()
    if arguments.template_landing:
        templates = Landing(
            market.spark, arguments.template_landing, TEMPLATE_FEED_SCHEMA
        )
        job = PairedRanking(job)
        feed = union_streams(feed, templates.stream())
    job.start(feed, arguments.interval).awaitTermination()


def _run_query(market: MarketTables, arguments: argparse.Namespace) -> None:
    accepts_output_dir = "output_dir" in inspect.signature(arguments.job).parameters
    job_kwargs = {"output_dir": arguments.output} if accepts_output_dir else {}
    result = arguments.job(market.spark, market.folder, **job_kwargs)
    (
        write_table(result, arguments.output, "result") if arguments.output else result
    ).show()


def _job(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"panelrank.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"panelrank.queries has no job {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("panelrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(command=handler)
        return subparser

    csv_import = add_command(
        "import-csv", _run_import, "Turn CSV files into new input tables."
    )
    for table in _CSV_TABLES:
        csv_import.add_argument(f"--{table.replace('_', '-')}", metavar="CSV")

    baseline = add_command(
        "baseline", _run_baseline, "Train, validate, rank the template and report."
    )
    baseline.add_argument("--holdout-days", type=int, default=HOLDOUT_DAYS)
    baseline.add_argument("--seed", type=int, default=SEED)
    baseline.add_argument(
        "--row-cap", type=int, help="train on a sample of this many rows"
    )
    baseline.add_argument("--preset", choices=_PRESETS, default="primary")
    baseline.add_argument(
        "--strict", action="store_true", help="fail on unpriced template keys"
    )
    baseline.add_argument(
        "--single-file", action="store_true", help="write one ranking file"
    )

    parse_date = datetime.date.fromisoformat
    serve = add_command(
        "serve", _run_serve, "Publish the daily blend of model and rule as prices land."
    )
    serve.add_argument(
        "--landing", required=True, help="folder in which the feed lands"
    )
    serve.add_argument(
        "--template-landing", help="folder in which templates land, if streamed"
    )
    serve.add_argument(
        "--first-day", type=parse_date, required=True, help="the first day served"
    )
    serve.add_argument(
        "--cutoff",
        type=parse_date,
        default=HISTORY_CUTOFF,
        help="start of rule history",
    )
    serve.add_argument("--interval", help="keep polling, for example every '1 minute'")
    serve.add_argument(
        "--adjacent-rows", action="store_true", help="features follow row order"
    )

    for train_parser in (baseline, serve):
        train_parser.add_argument(
            "--output", required=True, help="folder for all that is written"
        )
        train_parser.add_argument(
            "--round-limit", type=int, help="lower the boosting round limits"
        )

    query = add_command(
        "query", _run_query, "Run a ready-made job and show its result."
    )
    query.add_argument("job", type=_job, help="for example backtests.rule_backtest")
    query.add_argument("--output", help="folder for the job's outputs and its result")
    return parser
