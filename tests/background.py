"""Run the slow work of parametrised tests in background threads, since a single small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


def get_selected_params(request: pytest.FixtureRequest, test_name: str) -> list[dict]:
    """Return the parameters of each case of ``test_name`` in the requesting module that is selected for this session."""
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and item.originalname == test_name
    )
    return [item.callspec.params for item in cases]


@contextmanager
def started(tasks: Mapping[Hashable, Callable]) -> Iterator[dict[Hashable, Future]]:
    pool = ThreadPoolExecutor(5)
    try:
        yield {key: pool.submit(task) for key, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)
