"""Alerts for accounts with consecutive recharge failures."""

from __future__ import annotations

from typing import override

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from topupwatch.operators.joins import lookup_join
from topupwatch.operators.ordering import (
    integer_block,
    with_sequence_ids,
    with_running_aggregates,
)
from topupwatch.operators.records import POSITION_KEY, extract_facts
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import stored_log
from topupwatch.storage.schemas import POSITION_SCHEMA
from topupwatch.storage.tables import ChangeId, KeyedTable, Table
from topupwatch.streaming.job import StreamJob

ACCOUNT_KEY = ["account_key"]
# Sort key for an account's events. Times are epoch microseconds so Parquet statistics cover them.
ORDER = ["arrival", *POSITION_KEY]
# Value of ``closed`` for a failure run that has not yet been ended by a success.
OPEN_RUN_SENTINEL = 2**63 - 1

_ORDER_SCHEMA = f"account_key string, arrival long, {POSITION_SCHEMA}"


def find_failure_runs(events_df: DataFrame) -> DataFrame:
    """Return each account's maximal runs of consecutive failures, keyed by their first failure.

    Each event represents ``failures`` consecutive failures ending at ``last_arrival``, or a success
    if ``failures`` is 0. ``closed`` is the arrival time of the success that ends the run.
    """
    is_success = expr("int(failures = 0)")
    return (
        _with_running_sum(events_df, "successes", is_success)
        .groupBy(
            *ACCOUNT_KEY, (col("successes") - is_success).alias("successes_before")
        )
        .agg(
            F.min(struct(*ORDER)).alias("first"),
            expr("sum(failures) AS failures"),
            expr("max(last_arrival) FILTER (WHERE failures > 0) AS last_arrival"),
            expr(f"min(if(failures = 0, arrival, {OPEN_RUN_SENTINEL})) AS closed"),
        )
        .filter("failures > 0")
        .select(*ACCOUNT_KEY, "first.*", "failures", "last_arrival", "closed")
    )


class FailureStreaks(StreamJob):
    """Tracks all failure runs and alerts on those with at least ``least_failures`` failures.

    A batch extends the runs that were open at its earliest arrival time. Topics are not consumed in
    sync, so it may also overlap earlier batches in time and split or extend their runs. All
    outcomes are therefore retained, and only the overlapping time range is recomputed.
    """

    least_failures = 3

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.outcomes = Table(
            spark,
            f"{folder}/outcomes",
            f"{_ORDER_SCHEMA}, failures long, last_arrival long",
            sort_by="arrival",
        )
        self.runs = KeyedTable(
            spark,
            f"{folder}/runs",
            f"{_ORDER_SCHEMA}, closed long, failures long, last_arrival long",
            [*ACCOUNT_KEY, *ORDER, "closed"],
            sort_by="closed",
        )

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_facts(stream.filter("account_key IS NOT NULL")).selectExpr(
            *ACCOUNT_KEY,
            "unix_micros(arrived_at) AS arrival",
            *POSITION_KEY,
            "1 - success AS failures",
            "arrival AS last_arrival",
        )

    @override
    def store(self, batch: DataFrame, change_id: ChangeId) -> None:
        with cached(batch):
            if not self.outcomes.version():
                self.runs.upsert(find_failure_runs(batch), change_id)
            elif not self.runs.holds(change_id):
                self._rework_runs(batch, change_id)
            self.outcomes.append(batch, change_id)

    def alerts(self) -> DataFrame:
        """Return streaks that meet the threshold, numbered per account, with a recovery flag."""
        streaks_df = self.runs.read().filter(col("failures") >= self.least_failures)
        return _with_running_sum(streaks_df, "streak_no", lit(1)).selectExpr(
            *ACCOUNT_KEY,
            "streak_no",
            "failures",
            "timestamp_micros(arrival) AS first_arrived_at",
            "timestamp_micros(last_arrival) AS last_arrived_at",
            f"closed != {OPEN_RUN_SENTINEL} AS recovered",
        )

    def _rework_runs(self, batch: DataFrame, change_id: ChangeId) -> None:
        """Recompute the runs of the batch's accounts that were open at its earliest arrival."""
        batch_start = batch.agg(F.min("arrival")).first()[0]
        if batch_start is None:
            return
        accounts_df = batch.select(*ACCOUNT_KEY).distinct()

        def filter_affected(df: DataFrame, time_col: str) -> DataFrame:
            return lookup_join(
                df.filter(col(time_col) >= batch_start),
                accounts_df,
                ACCOUNT_KEY,
                "left_semi",
            )

        with cached(
            self.runs.read(lambda df: filter_affected(df, "closed"))
        ) as reopened_df:
            overlap_df = filter_affected(self.outcomes.read(), "arrival")
            events_df = batch.unionByName(overlap_df).unionByName(
                self._failures_before(batch_start, reopened_df)
            )
            self.runs.upsert(
                find_failure_runs(events_df), change_id, delete=reopened_df
            )

    def _failures_before(self, cutoff: int, runs_df: DataFrame) -> DataFrame:
        """Return the runs' failures before ``cutoff`` as events, expanding only runs spanning it."""
        earlier_runs_df = runs_df.filter(f"last_arrival < {cutoff}").drop("closed")
        spanning_runs_df = runs_df.filter(
            f"arrival < {cutoff} AND last_arrival >= {cutoff}"
        )
        min_arrival = spanning_runs_df.agg(F.min("arrival")).first()[0]
        if min_arrival is None:
            return earlier_runs_df
        run_starts_df = spanning_runs_df.select(
            *ACCOUNT_KEY, struct(*ORDER).alias("start")
        )
        outcomes_df = self.outcomes.read().filter(
            f"arrival >= {min_arrival} AND arrival < {cutoff}"
        )
        expanded_df = lookup_join(
            outcomes_df, run_starts_df, ACCOUNT_KEY, "inner"
        ).filter(struct(*ORDER) >= col("start"))
        return earlier_runs_df.unionByName(expanded_df.drop("start"))


def stream_failure_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored log and return each account's streaks of three or more failures."""
    job = FailureStreaks(
        spark, output_dir or new_work_folder(spark, "streaks"), CATCH_UP
    )
    return job.run(stored_log(spark, data_dir)).alerts()


def _with_running_sum(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add ``output_col``, the per-account running sum of ``value`` including the current row."""
    sequenced_df = with_sequence_ids(df, *ACCOUNT_KEY, *ORDER)
    block = integer_block("place")
    return with_running_aggregates(
        sequenced_df, ACCOUNT_KEY, block, ["place"], **{output_col: (F.sum, value)}
    )
