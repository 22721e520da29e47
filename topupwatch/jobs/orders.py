"""Track each order's latest outcome across duplicate, revised and out-of-order notifications."""

from __future__ import annotations

from typing import override

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.functions.money import AMOUNT_TYPE, cast_decimals_to_double
from topupwatch.operators.records import POSITION_KEY, extract_facts
from topupwatch.session import cached, new_work_folder
from topupwatch.settings import CATCH_UP, Subscription
from topupwatch.sources.replay import split_into_equal_periods, stored_log
from topupwatch.storage.schemas import POSITION_SCHEMA
from topupwatch.storage.tables import ChangeId, MergeTable
from topupwatch.streaming.job import StreamJob

# Column order makes max() pick the latest outcome: by event time, arrival time, then log position.
OUTCOME_COLUMNS = [
    "notified_at",
    "arrived_at",
    *POSITION_KEY,
    "result_code",
    "province_code",
    "money",
]
CATCH_UP_INCREMENTS = 3


class OrderTable:
    """State table with one row per order. Loading increments in any order gives the same result."""

    SCHEMA = f"""
        request_id string,
        outcome struct<notified_at timestamp, arrived_at timestamp, {POSITION_SCHEMA},
                       result_code string, province_code string, money {AMOUNT_TYPE}>,
        notifications long,
        successes long"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        aggregations = {"outcome": F.max, "notifications": F.sum, "successes": F.sum}
        self.table = MergeTable(spark, path, self.SCHEMA, aggregations)

    def load(self, facts: DataFrame, change_id: ChangeId) -> None:
        """Upsert ``facts``, unless ``change_id`` has already been applied."""
        updates = facts.selectExpr(
            "request_id",
            f"struct({', '.join(OUTCOME_COLUMNS)}) AS outcome",
            "1L AS notifications",
            "success AS successes",
        )
        self.table.upsert(updates, change_id)

    def read(self) -> DataFrame:
        """Return each order's latest outcome, flagging orders with conflicting notifications."""
        return self.table.read().selectExpr(
            "request_id",
            "outcome.notified_at",
            "outcome.result_code",
            "outcome.province_code",
            "outcome.money",
            "notifications",
            "successes > 0 AND successes < notifications AS conflicting",
        )


class OrderLoader(StreamJob):
    """Incrementally loads the log into the order table, reading and parsing each record once.

    A catch-up batch may span days. It is split by arrival time into at most ``increments`` periods,
    each upserted separately, so readers see earlier orders without waiting for the whole batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscription: Subscription = Subscription(),
        increments: int = 1,
    ) -> None:
        super().__init__(spark, folder, subscription)
        self.increments = increments
        self.orders = OrderTable(spark, f"{folder}/orders")

    @override
    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_facts(stream).select("request_id", "success", *OUTCOME_COLUMNS)

    @override
    def store(self, batch: DataFrame, change: ChangeId) -> None:
        with cached(batch):
            for index, period in enumerate(
                split_into_equal_periods(batch, "arrived_at", self.increments)
            ):
                period_change_id = ChangeId(f"{change.writer}/{index}", change.number)
                self.orders.load(
                    batch.filter(period.holds("arrived_at")), period_change_id
                )


def order_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log into the order table, one arrival period at a time, and return the table.

    Rerunning with the same ``output_dir`` loads only the files added since the previous run.
    """
    folder = output_dir or new_work_folder(spark, "orders")
    loader = OrderLoader(spark, folder, CATCH_UP, CATCH_UP_INCREMENTS)
    return cast_decimals_to_double(
        loader.run(stored_log(spark, data_dir)).orders.read()
    )
