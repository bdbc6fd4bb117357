"""Journal of a store's runs: a run that stops anywhere is completed by its retry.

    journal/          append-only log of runs that started and finished, a few rows per day
    runs/<number>/    what each run has worked out, one folder per step, each written once

Every run has a number, so that a second run of the same date is told apart from the retry
of the first. A run reads what its earlier attempts worked out instead of deriving it from
tables that they may have changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks, store

EVENTS = "run long, as_of date, request string, event string, loaded boolean, at timestamp"


@dataclass(frozen=True)
class Run:
    number: int
    as_of: date
    request: str | None  # what the run answers, such as a stream's batch; None for a plain run
    started_at: datetime
    finished: bool = False
    loaded: bool = False


def runs(spark: SparkSession, root: str) -> list[Run]:
    """All runs of the store, oldest first."""
    path = store.path(root, "journal")
    if not store.exists(spark, path):
        return []
    log = spark.read.schema(EVENTS).parquet(path)
    rows = log.groupBy("run").agg(
        F.first("as_of"), F.first("request"), F.min("at"), F.bool_or(F.col("event") == "finish"), F.bool_or("loaded"))
    return [Run(*row) for row in sorted(rows.collect())]


def _log(spark: SparkSession, root: str, run: Run, event: str, loaded: bool, at: datetime) -> None:
    row = [(run.number, run.as_of, run.request, event, loaded, at)]
    spark.createDataFrame(row, EVENTS).coalesce(1).write.mode("append").parquet(store.path(root, "journal"))


def begin(spark: SparkSession, root: str, as_of: date, request: str | None = None) -> Run:
    """The run to work on: the unfinished one of this date and request, or a new one. A request
    that was answered before gives its finished run."""
    known = runs(spark, root)
    same = [r for r in known if (r.as_of, r.request) == (as_of, request) and (request is not None or not r.finished)]
    if same:
        return same[-1]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    run = Run(max((r.number for r in known), default=0) + 1, as_of, request, now)
    _log(spark, root, run, "start", False, now)
    return run


def finish(spark: SparkSession, root: str, run: Run, loaded: bool = False) -> None:
    _log(spark, root, run, "finish", loaded, datetime.now(timezone.utc).replace(tzinfo=None))


def step(spark: SparkSession, root: str, run: Run, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What `build` gave when this step of the run was first completed."""
    path = os.path.join(store.path(root, "runs"), str(run.number), name)
    if not store.exists(spark, os.path.join(path, "_SUCCESS")):
        sinks.write_parquet(build(), path)
    return spark.read.parquet(path)
