"""Session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every fleetlens job relies on: UTC session clock (all stored times are
#: UTC wall-clock values), adaptive execution for runtime coalescing and skew
#: splitting, Arrow for the few vectorised Python helpers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Sending requests has side effects: never run a duplicate attempt on purpose.
    "spark.speculation": "false",
    # Let Spark remove its own checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the running context (``SparkContext.setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting. Jobs put lineage cuts, response tables and
    stream checkpoints below it, so it must be storage every executor can reach.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One JVM: a folder on this machine is reachable by every executor thread.
        local_dir = tempfile.mkdtemp(prefix="fleetlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir before running this job")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at :func:`checkpoint_root` if nothing did yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`checkpoint_root` for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and read it from there.

    Used before a small intermediate result is read several times, so that the
    large scan and shuffle behind it run once, and so that a lost executor costs
    a re-read instead of a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
