"""Serve rankings by joining two streams on date: prices, and templates listing the keys to rank.

Either stream may run ahead. A day's bars are scored on arrival, so data received while that day is
pending cannot change its ranks. The side that arrives first is buffered in a date-partitioned table,
and a small state file tracks the pending dates. The batch that completes a day publishes it.
"""

import datetime
import json
import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnull, lit
from pyspark.sql.types import StructType

from panelrank.columns import DATE, DELIVERY, TEMPLATE_SEQ
from panelrank.operators.bars import collect_distinct_dates, filter_by_dates, union_all
from panelrank.session import run_concurrently
from panelrank.sources.market import SCHEMAS, TEMPLATE
from panelrank.storage import materialize, read_text, write_partitions, write_text
from panelrank.streaming.daily import Batch, DailyJob, ServedBatch
from panelrank.streaming.landing import Landing, deliver_in_instalments
from panelrank.streaming.rankings import TemplateJob
from panelrank.streaming.state import slot

log = logging.getLogger(__name__)

# All template rows for a date arrive in one delivery, which may be before, on or after that date.
TEMPLATE_FEED_SCHEMA = f"{SCHEMAS[TEMPLATE]}, {DELIVERY} date"

_IS_REQUEST = "_is_request"
_SCORES = "held_scores"
_REQUESTS = "held_requests"


class ArrivedDates(NamedTuple):
    """The dates received on the price and template streams. State is bounded by the number of dates."""

    priced: frozenset[datetime.date] = frozenset()
    requested: frozenset[datetime.date] = frozenset()

    @property
    def complete(self) -> frozenset[datetime.date]:
        """The dates received on both streams."""
        return self.priced & self.requested

    @property
    def waiting(self) -> frozenset[datetime.date]:
        """The dates received on only one stream."""
        return self.priced ^ self.requested


def union_streams(prices: DataFrame, templates: DataFrame) -> DataFrame:
    """Union the inputs of a :class:`PairedRanking`. Each source has its own checkpoint offsets."""
    return union_all([prices, templates.withColumn(_IS_REQUEST, lit(True))])


class PairedRanking(DailyJob):
    """Runs a ranking job on a streamed template, and publishes each day in template order.

    ``ready_date`` is the later of the trade date and its template's delivery date. A date missing
    either input does not block other dates, and its bars are still added to the history. Only the
    first template for each date is used.
    """

    def __init__(self, job: TemplateJob) -> None:
        super().__init__(job.spark, job.folder)
        self.schema = f"{job.schema}, ready_date date"
        self._job = job

    def arrivals_before(self, batch_id: int) -> ArrivedDates:
        """Load the dates received in all batches before ``batch_id``."""
        if batch_id == 0:
            return ArrivedDates()
        state = json.loads(read_text(self.spark, self._arrivals_file(batch_id - 1)))
        return ArrivedDates(
            *[frozenset(map(datetime.date.fromisoformat, dates)) for dates in state]
        )

    def process(self, batch: Batch) -> Sequence[datetime.date]:
        prior_arrivals = self.arrivals_before(batch.id)
        price_batch = batch._replace(
            rows=batch.rows.filter(isnull(_IS_REQUEST)).drop(_IS_REQUEST)
        )
        price_dates, request_dates = run_concurrently(
            self.spark,
            partial(self._job.take_in, price_batch, self._hold_scores),
            partial(
                self._hold_requests, batch.rows.filter(_IS_REQUEST), prior_arrivals
            ),
        )
        arrivals = ArrivedDates(
            prior_arrivals.priced.union(price_dates),
            prior_arrivals.requested.union(request_dates),
        )
        if ready_dates := sorted(arrivals.complete - prior_arrivals.complete):
            self._publish_days(ready_dates, batch.id)
        state = [sorted(map(str, dates)) for dates in arrivals]
        write_text(self.spark, self._arrivals_file(batch.id), json.dumps(state))
        log.info(
            "batch %d: %d days published, %d open",
            batch.id,
            len(ready_dates),
            len(arrivals.waiting),
        )
        return price_dates

    def _hold_scores(self, batch: ServedBatch) -> None:
        write_partitions(self._job.score(batch), self.folder, _SCORES, DATE)

    def _hold_requests(
        self, templates: DataFrame, prior_arrivals: ArrivedDates
    ) -> list[datetime.date]:
        dates = set(collect_distinct_dates(templates))
        for date in sorted(dates & prior_arrivals.requested):
            log.warning("a second template for %s is ignored", date)
        if new_dates := sorted(dates - prior_arrivals.requested):
            requests = filter_by_dates(templates, new_dates).select(
                StructType.fromDDL(TEMPLATE_FEED_SCHEMA).names
            )
            write_partitions(requests, self.folder, _REQUESTS, DATE)
        return new_dates

    def _publish_days(self, dates: Sequence[datetime.date], batch_id: int) -> None:
        scores = self._held(_SCORES, dates)
        requests = self._held(_REQUESTS, dates)
        ready_dates_df = requests.groupBy(DATE).agg(
            greatest(DATE, F.max(DELIVERY)).alias("ready_date")
        )
        # Materialize first, since range partitioning for the sort would compute the ranks twice.
        ranking = materialize(self._job.rank(scores, requests, batch_id))
        self.publish(
            ranking.join(broadcast(ready_dates_df), DATE).orderBy(DATE, TEMPLATE_SEQ)
        )

    def _held(self, name: str, dates: Sequence[datetime.date]) -> DataFrame:
        """Read the given date partitions of a buffer table without listing the others."""
        table_path = f"{self.folder}/{name}"
        partition_paths = [f"{table_path}/{DATE}={date}" for date in dates]
        buffered_df = self.spark.read.option("basePath", table_path).parquet(
            *partition_paths
        )
        return buffered_df.withColumn(DATE, col(DATE).cast("date"))

    def _arrivals_file(self, batch_id: int) -> str:
        return f"{self.folder}/arrivals/{slot(batch_id)}"


def backfill_paired(
    job: PairedRanking, prices: DataFrame, templates: DataFrame, num_batches: int
) -> DataFrame:
    """Backfill a job by replaying stored prices and templates, each by its own delivery dates."""
    deliveries = {
        Landing(job.spark, f"{job.folder}/{name}", df.schema.toDDL()): df
        for name, df in (("landing", prices), ("template_landing", templates))
    }
    streams = union_streams(*[landing.stream() for landing in deliveries])
    return deliver_in_instalments(job, streams, deliveries, num_batches)
