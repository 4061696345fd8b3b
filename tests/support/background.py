"""Run small Spark checks concurrently, since each one alone would leave most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

WORKERS = 6


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool and yield the futures, keyed by test node ID.

    It runs with the parameters of each selected test in the module that uses the calling fixture.
    """
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {
            item.nodeid: pool.submit(check, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
