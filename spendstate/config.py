"""Session settings and the shared working folder of streaming runs."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# A table is read by key for up to so many users at once (see ``sources.keyed``).
KEYS_PUSHED_DOWN = 500

# Settings every job relies on: event times are UTC, a JSON object that repeats a
# key keeps its last value (the behaviour of the producers' decoder), and lists of
# keys reach the Parquet reader one by one rather than as a range.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PUSHED_DOWN),
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_code_with_tasks()
    return spark


def ship_code_with_tasks() -> None:
    """Send this package's Python functions to executors inside each task.

    Functions given to ``mapInPandas`` and ``mapInArrow`` are then
    serialized by value, so executors need pandas and NumPy but not an
    installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def parallelism(spark: SparkSession) -> int:
    """Cores the session can run tasks on (its default parallelism).

    Sessions without a local SparkContext (Spark Connect) fall back to the
    ``spark.default.parallelism`` or shuffle partition setting.
    """
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        value = spark.conf.get("spark.default.parallelism", None) or spark.conf.get(
            "spark.sql.shuffle.partitions", "200"
        )
        return max(1, int(value))


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, pinned seeds and written tables live below it, so they
    survive the loss of any executor. Without the setting they go below the
    session's warehouse folder, which executors share too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        if context is not None:
            context.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/spendstate/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to, set from ``shared_dir``.

    Spark takes it from ``spark.checkpoint.dir`` at startup; a session given the
    setting later gets it here. Never a machine-local temporary folder.
    """
    context = _context(spark)
    if context is None:
        return shared_dir(spark)
    current = context.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/dataframe-checkpoints"
    context.setCheckpointDir(folder)
    return folder
