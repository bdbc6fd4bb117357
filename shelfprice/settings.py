"""Run parameters and session-level settings.

Every job takes its parameters explicitly; the defaults below are the values the
price watch has always run with.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Params:
    """Tunable values of the daily load, the deal rule and the bot."""

    window_days: int = 90           # days of history kept
    min_price_ratio: float = 0.3    # a promotion price must exceed this share of the shelf price
    publish_lag_days: int = 1       # a version dated D carries prices effective D - 1
    freshness_lag_days: int = 2     # a run on day D expects data effective D - 2
    z: float = 1.0                  # deviations below the mean for the target price
    epsilon: float = 0.0001         # added to the deviation so a flat price still has a margin
    quiet_weekdays: tuple[int, ...] = (5, 6)  # ISO weekdays without scheduled alerts: Friday, Saturday
    utc_offset_hours: int = 8       # of the bot's users, whose weekday counts
    n_draws: int = 5                # random deals per user
    label_tolerance: float = 0.1    # shelf and unit price closer than this show one price
    draw_seed: int = 7              # seed of the random deal draw
    prefix_slices: int = 1024       # time slices used to split hot keys in ordered counts
    extra: dict = field(default_factory=dict)


DEFAULT = Params()

# Standard store ranks, lower wins ties: (supermarket, preference).
SEED_STORES = [
    ("WELLCOME", 1.0),
    ("JASONS", 2.0),
    ("MANNINGS", 3.0),
    ("PARKNSHOP", 4.0),
    ("WATSONS", 5.0),
    ("AEON", 6.0),
    ("DCHFOOD", 7.0),
]

# Commands the bot answers; anything else is unknown.
BOT_COMMANDS = ["/start", "/help", "/list", "/sub", "/lucky", "/lang", "/alert", "/bye"]

NO_PROMOTION = "No Promotion"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for staged and versioned tables.

    It is the session's checkpoint folder, which on a cluster must be shared
    storage. Only a local session without one gets a fresh local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    root = conf_dir or sc_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="shelfprice-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df):
    """`df.checkpoint()` into the session's shared checkpoint folder, set from the
    session's settings first when the SparkContext has none."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the scratch root."""
    return os.path.join(scratch_root(spark), "shelfprice", f"{job}-{uuid.uuid4().hex[:12]}")


def as_date(value) -> date:
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))
