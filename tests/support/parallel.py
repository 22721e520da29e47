"""Helpers for running the slow part of parametrised tests concurrently.

On small inputs, single-threaded query planning dominates Spark's runtime, so several queries can
run in parallel.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

_MAX_WORKERS = 4


def get_selected_cases(request, test_func):
    """Return the parameters of each ``test_func`` case selected in the current pytest session."""
    items = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    )
    return [item.callspec.params for item in items]


@contextmanager
def started(work):
    """Submit the callables in ``work`` to a thread pool and yield futures under the same keys."""
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    try:
        yield {key: pool.submit(function) for key, function in work.items()}
    finally:
        pool.shutdown(cancel_futures=True)
