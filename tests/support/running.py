"""Helpers for running small jobs concurrently and testing restarts with injected failures."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from pyspark.errors import StreamingQueryException

from haulstream.sources.files import Folder

_STOP_MESSAGE = "stopped by the test"


def run_concurrently(func: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Run ``func(name)`` for each name in a thread pool. Jobs on tiny tables mostly wait, so this is much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def stopping_after_every_write():
    """Inject a job failure after each successful commit of a table batch, topic batch or watermark."""
    original_staged = Folder.staged

    @contextmanager
    def commit_then_fail(folder, name):
        with original_staged(folder, name) as staging_path:
            yield staging_path
        if not name.startswith("_"):
            raise InterruptedError(_STOP_MESSAGE)

    with mock.patch.object(Folder, "staged", commit_then_fail):
        yield


def restart_until_done(job: Callable[[], object]) -> int:
    """Restart the job after each injected failure until it completes, and return the number of restarts."""
    for restarts in range(100):
        try:
            job()
            return restarts
        except (InterruptedError, StreamingQueryException) as error:
            if _STOP_MESSAGE not in str(error):
                raise
    raise AssertionError("The job makes no progress between restarts")
