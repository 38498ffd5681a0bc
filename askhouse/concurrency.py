"""Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Event
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from askhouse.settings import CONCURRENT_LOADS

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit the actions to a thread pool in order and return their results in the same order.

    If an action fails, pending actions are skipped. The error is raised once the running
    actions have finished.
    """
    failed = Event()

    def run_unless_failed(action: Callable[[], T]) -> T | None:
        if failed.is_set():
            return None
        try:
            return action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(CONCURRENT_LOADS.get(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), action)
            for action in actions
        ]
    return [future.result() for future in futures]


def run_in_turns(
    spark: SparkSession, actions: Sequence[Callable[[Callable[[], object]], T]]
) -> list[T]:
    """Run the actions concurrently but commit them in order, stopping at the first failure.

    Each action receives a callback to invoke just before committing. The callback blocks until
    all earlier actions finish and raises if any of them failed. A failure also cancels the Spark
    jobs of later actions.
    """
    sc = spark.sparkContext
    job_tags = [uuid4().hex for _ in actions]

    def run_action(index: int, predecessor: Future) -> T:
        sc.addJobTag(job_tags[index])
        try:
            if predecessor.done():
                predecessor.result()
            result = actions[index](predecessor.result)
            predecessor.result()
            return result
        except BaseException:
            for tag in job_tags[index + 1 :]:
                sc.cancelJobsWithTag(tag)
            raise
        finally:
            sc.removeJobTag(job_tags[index])

    futures = [Future()]
    futures[0].set_result(None)
    with ThreadPoolExecutor(CONCURRENT_LOADS.get(spark)) as pool:
        for index in range(len(actions)):
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(run_action), index, futures[-1]
                )
            )
    return [future.result() for future in futures[1:]]
