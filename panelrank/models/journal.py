"""Training checkpoints on shared storage, used to resume an interrupted fit."""

import hashlib
import json
import uuid
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelrank.models.curves import Curve
from panelrank.storage import claim_output_path, exists, read_text, write_text

PROGRESS_DIR = "fit_progress"

_FINISHED = "_FINISHED"


class Checkpoint(NamedTuple):
    """The trees from one segment of consecutive rounds, with per-round scores where tracked."""

    trees: GBTRegressionModel
    train_curve: Curve
    valid_curve: Curve


class CheckpointStore:
    """Stores the checkpoints of one fit in a job's folder, under a hash of ``fit_key``.

    Fits with different data or settings never see each other's checkpoints and can share a folder.
    Checkpoints of a finished fit are not reused: repeating that fit trains from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str, fit_key: object) -> None:
        digest = hashlib.sha256(repr(fit_key).encode()).hexdigest()[:32]
        root = claim_output_path(spark, folder, PROGRESS_DIR)
        attempts = (f"{root}/{digest}-{attempt}" for attempt in count(1))
        self._spark = spark
        self._folder = next(
            path for path in attempts if not exists(spark, f"{path}/{_FINISHED}")
        )

    def stretches(self) -> list[Checkpoint]:
        """Load the saved checkpoints in order, ignoring any that was only partially written."""
        committed = takewhile(lambda i: exists(self._spark, self._mark(i)), count())
        return [self._read(index) for index in committed]

    def record(self, index: int, checkpoint: Checkpoint) -> None:
        """Save a checkpoint under its zero-based segment index."""
        trees_dir = f"trees-{uuid.uuid4().hex}"
        checkpoint.trees.save(f"{self._folder}/{trees_dir}")
        entry = checkpoint._asdict() | {"trees": trees_dir}
        write_text(self._spark, f"{self._folder}/{index}.json", json.dumps(entry))
        write_text(self._spark, self._mark(index), "")

    def close(self) -> None:
        """Mark the fit as finished."""
        write_text(self._spark, f"{self._folder}/{_FINISHED}", "")

    def _read(self, index: int) -> Checkpoint:
        entry = json.loads(read_text(self._spark, f"{self._folder}/{index}.json"))
        trees = GBTRegressionModel.load(f"{self._folder}/{entry['trees']}")
        return Checkpoint(**entry | {"trees": trees})

    def _mark(self, index: int) -> str:
        return f"{self._folder}/_RECORDED_{index}"
