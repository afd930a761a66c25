"""Spark session settings and shared folders for the warehouse jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the loaders rely on: UTC for stamps without zone, adaptive execution for
# skewed keys and small batches, and Parquet as the table format.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

WORKSPACE_CONF = "spark.tidemark.workspace"

MAX_OPEN_FILES = 200
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def workspace_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep warehouse state.

    Taken from ``spark.tidemark.workspace`` if set, else from the catalog's
    warehouse folder, which a cluster points at shared storage.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "tidemark")
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job's warehouse state."""
    return _join(workspace_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the workspace only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(workspace_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each folder they write, up to ``MAX_OPEN_FILES``.

    They then need not sort their rows by folder, which spills large loads to disk.
    """
    earlier = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, earlier)
