"""Tests for the shared folder, intermediate tables, checkpoints and output writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from panelrank.session import run_concurrently
from panelrank.storage import (
    SHARED_FOLDER_SETTING,
    RollingCheckpoint,
    intermediate_scope,
    materialize,
    move,
    read_text,
    get_shared_folder,
    write_table,
    write_text,
)
from tests.building import list_checkpoints


def get_table_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediate_tables_are_written_to_configured_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert get_table_path(materialized_df).is_relative_to(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_scope_drops_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with intermediate_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: get_table_path(materialize(outer_df))
        )
        assert scoped_path.exists()
    assert not scoped_path.exists() and outer_df.count() == 3


def test_rolling_checkpoint_keeps_last_successful_write_and_preserves_other_checkpoints(
    spark,
):
    other_df = RollingCheckpoint().take(spark.range(2))
    paths_before, checkpoint, df = (
        list_checkpoints(spark),
        RollingCheckpoint(),
        spark.range(3),
    )
    for _ in range(3):
        df = checkpoint.take(df.selectExpr("id + 1 AS id"))
        (latest_path,) = list_checkpoints(spark) - paths_before
    with pytest.raises(PySparkException, match="made-up failure"):
        checkpoint.take(df.selectExpr("raise_error('made-up failure')"))
    assert [row.id for row in df.collect()] == [3, 4, 5]
    checkpoint.close()
    assert not latest_path.exists() and other_df.count() == 2
    assert checkpoint.take(other_df.limit(0)).isEmpty()
    checkpoint.close()


def test_move_does_not_overwrite_destination(spark, folder):
    write_text(spark, f"{folder}/a", "終値")
    write_text(spark, f"{folder}/b", "kept")
    with pytest.raises(FileExistsError):
        move(spark, f"{folder}/a", f"{folder}/b")
    move(spark, f"{folder}/a", f"{folder}/c")
    assert [read_text(spark, f"{folder}/{name}") for name in "bc"] == ["kept", "終値"]


def test_write_table_overwrites_only_previous_output(spark, folder):
    write_table(spark.range(5), folder, "ours")
    assert write_table(spark.range(3), folder, "ours").count() == 3
    write_text(spark, f"{folder}/theirs/notes.txt", "kept")
    with pytest.raises(FileExistsError, match="theirs"):
        write_table(spark.range(3), folder, "theirs")
    assert read_text(spark, f"{folder}/theirs/notes.txt") == "kept"
