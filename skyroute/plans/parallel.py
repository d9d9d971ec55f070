"""Submit independent Spark jobs concurrently from one session.

Writing several tables (silver tables, gold reports) one after another
leaves the cluster idle while a small table's job is planned and
committed.  Submitting them from a few driver threads lets the scheduler
run their stages side by side; each job still runs distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 4


def run_all(tasks: Sequence[Callable[[], T]], workers: int = DEFAULT_WORKERS) -> list[T]:
    """Run ``tasks`` on up to ``workers`` threads; results in task order.

    The first exception is raised once every task has finished.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
        for error in errors:
            if error is not None:
                raise error
        return [f.result() for f in futures]
