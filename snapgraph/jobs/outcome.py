"""The job result type, and helpers for logging results and running Spark jobs concurrently."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger("snapgraph.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its run metrics (``figures``)."""

    table: DataFrame
    figures: dict[str, Any]

    @property
    def exit_code(self) -> int:
        """The exit code to report to a scheduler; a nonzero value blocks downstream tasks."""
        return self.figures.get("exit_code", 0)


def finish_job(job_name: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log the metrics of a finished job and return its result."""
    logger.info("%s finished: %s", job_name, metrics)
    return JobResult(table, metrics)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item in its own thread, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
