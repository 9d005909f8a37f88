"""Session settings and the shared work folder.

Jobs that materialise intermediate state (staging tables, dimension
snapshots, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage;
only a local session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting (customer hot keys), Arrow
# for the few pandas-backed steps, and RocksDB stream state (kept off the
# JVM heap, with changelog checkpoints), since redelivery dedup remembers
# days of event ids.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  A local-mode session without one
    gets a fresh temporary folder; any other session must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = (context.master if context is not None else spark.conf.get("spark.master", "")) or ""
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    if context is None:
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that have none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_instant(now: _dt.datetime | None = None) -> _dt.datetime:
    """The single instant stamped on every row a job run writes (UTC)."""
    if now is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is None:
        return now.replace(tzinfo=_dt.timezone.utc)
    return now


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
