"""Spark session configuration and concurrent job submission."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

# These settings do not affect results; the jobs work with any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Maps (session, setting name) to the original value, followed by the active overrides.
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tamiz").config(
        map={**RECOMMENDED_SETTINGS, **(extra_settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block. Blocks in different threads may overlap."""
    with _OVERRIDES_LOCK:
        for name, value in settings.items():
            value_stack = _OVERRIDES[spark, name]
            value_stack += (
                [value] if value_stack else [spark.conf.get(name, None), value]
            )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for name, value in settings.items():
                value_stack = _OVERRIDES[spark, name]
                del value_stack[-1 - value_stack[::-1].index(value)]
                if value_stack[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value_stack[-1])
                if len(value_stack) == 1:
                    del _OVERRIDES[spark, name]


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[K, T](
    spark: SparkSession, action: Callable[[K], T], items: Collection[K]
) -> dict[K, T]:
    """Apply `action` to each item using `run_concurrently` and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, [partial(action, item) for item in items]),
            strict=True,
        )
    )
