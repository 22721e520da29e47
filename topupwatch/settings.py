"""Topic subscriptions and rate limits for log consumers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

MONITOR_GROUP = "monitor"
MONITOR_TOPICS = "topup_app,topup_web"


@dataclass(frozen=True)
class Subscription:
    """Configuration for one consumer.

    Attributes:
        topics: comma-separated topic names; ``None`` reads every topic.
        group: the consumer group under which offsets are committed.
        batch_interval: seconds between micro-batches.
        rate_cap: maximum records per second per partition; ``None`` disables it for catch-up runs.
    """

    topics: str | None = None
    group: str = MONITOR_GROUP
    batch_interval: float = 2.0
    rate_cap: int | None = 100

    def __post_init__(self) -> None:
        if self.batch_interval <= 0:
            raise ValueError("batch_interval must be positive")
        if self.rate_cap is not None and self.rate_cap <= 0:
            raise ValueError("rate_cap must be positive, or None for no cap")
        if self.topics is not None and not self.topic_names:
            raise ValueError("topics must name at least one topic, or be None for all")

    @property
    def topic_names(self) -> list[str]:
        """The subscribed topics; empty if every topic is read."""
        return [name.strip() for name in (self.topics or "").split(",") if name.strip()]

    @property
    def batch_length(self) -> timedelta:
        """The batch interval as a duration."""
        return timedelta(seconds=self.batch_interval)

    @property
    def records_per_batch(self) -> int | None:
        """The maximum number of records per partition in one batch."""
        return self.rate_cap and max(1, int(self.rate_cap * self.batch_interval))


MONITOR = Subscription(MONITOR_TOPICS)
# Process historical data without a rate limit, for the monitor's topics or for all topics.
MONITOR_CATCH_UP = Subscription(MONITOR_TOPICS, rate_cap=None)
CATCH_UP = Subscription(rate_cap=None)
