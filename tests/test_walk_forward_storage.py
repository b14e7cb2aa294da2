"""Tests for disk usage during walk-forward validation of a large table."""

from pathlib import Path

from panelrank.columns import LABEL
from panelrank.models.presets import Preset
from panelrank.plans import training
from panelrank.storage import materialize, get_shared_folder
from tests.building import collect_column, make_numbered_bars


def test_large_folds_run_sequentially_and_clean_up_intermediate_tables(
    spark, monkeypatch
):
    def list_intermediate_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("panelrank/intermediate-*"))

    def boost_spy(train, _, *args, **kwargs):
        events.append("start")
        result = boost(train, ["x"], *args, **kwargs)
        events.append("end")
        return result

    session = spark.newSession()
    df = materialize(
        make_numbered_bars(session, 5_000, "sin(id) AS x", f"x + cos(id) AS {LABEL}")
    )
    max_partition_bytes = 60_000 // spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    events = []
    boost = training.boost
    tables_before = list_intermediate_tables()
    monkeypatch.setattr(training, "boost", boost_spy)
    folds = training.validate_walk_forward(df, Preset("one", 1, 1, 2), days=15)
    assert collect_column(folds, "train_rows", "fold_no") == [3_500, 2_000]
    assert (
        events == ["start", "end"] * 2 and list_intermediate_tables() == tables_before
    )
