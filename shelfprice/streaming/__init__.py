"""Structured Streaming jobs: snapshot files and chat messages processed as they land."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Give the session other `spark.sql` settings (dots as underscores) for a while."""
    names = {f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def adaptively(apply: Callable[[DataFrame, int], None], partitions: str) -> Callable[[DataFrame, int], None]:
    """`apply` for `foreachBatch`, with adaptive execution and up to `partitions` for its own jobs.

    Spark switches adaptive execution off for a whole stream, as its state needs fixed partitions. The jobs on a
    micro-batch would then run every shuffle in all partitions, however small it is, and broadcast no small table.
    """
    def run(batch: DataFrame, number: int) -> None:
        with configured(batch.sparkSession, adaptive_enabled="true", shuffle_partitions=partitions):
            apply(batch, number)

    return run
