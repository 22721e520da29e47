"""Registry of the streaming jobs that can be deployed as long-running services."""

from __future__ import annotations

import signal
import threading

from topupwatch.jobs.orders import OrderLoader
from topupwatch.sources.streams import Source
from topupwatch.streaming.anomalies import MinuteAnomalies
from topupwatch.streaming.counters import DailySuccessCounter
from topupwatch.streaming.feed import CounterFeed
from topupwatch.streaming.intake import LogArchive, QuarantineSplitter
from topupwatch.streaming.job import Stream
from topupwatch.streaming.live import LiveMonitor
from topupwatch.streaming.monitor import RechargeMonitor
from topupwatch.streaming.orders import NotificationDeduplicator, RequestTimeouts
from topupwatch.streaming.sessions import AccountSessions
from topupwatch.streaming.silence import ProvinceInactivityAlerts
from topupwatch.streaming.streaks import FailureStreaks
from topupwatch.streaming.strict import StrictMonitor
from topupwatch.streaming.windows import OnTimeMinutes, SlidingSuccessRate

SERVICES: dict[str, type[Stream]] = {
    "monitor": LiveMonitor,
    "replay-monitor": RechargeMonitor,
    "strict-monitor": StrictMonitor,
    "counter-feed": CounterFeed,
    "daily-success": DailySuccessCounter,
    "quarantine": QuarantineSplitter,
    "archive": LogArchive,
    "orders": OrderLoader,
    "on-time-minutes": OnTimeMinutes,
    "sliding-success": SlidingSuccessRate,
    "deduplicate": NotificationDeduplicator,
    "timeouts": RequestTimeouts,
    "sessions": AccountSessions,
    "streaks": FailureStreaks,
    "silence": ProvinceInactivityAlerts,
    "anomalies": MinuteAnomalies,
}


def serve_until_signalled(job: Stream, source: Source) -> None:
    """Run ``job`` until it fails, or until SIGTERM or SIGINT stops it after the current batch."""
    stop_event = threading.Event()
    stop_signals = (signal.SIGTERM, signal.SIGINT)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in stop_signals
    }
    try:
        job.start(source)
        while not stop_event.is_set():
            if job.wait(seconds=1):
                return
        job.stop()
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
