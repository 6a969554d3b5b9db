"""Session helpers: the shared work folder and the settings jobs rely on.

Jobs that write zone tables, stream checkpoints or cut lineage need a folder
that every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
we read it from the session and only create a local one when the session runs
in local mode and nothing is configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (created locally only in local mode)."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its "
            "zone tables, checkpoints and stream state"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable (shared) folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/lineage")
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared folder: computed once, and kept when an executor is lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs under the shared root: ``<root>/sheenlab/<parts>``."""
    path = "/".join([shared_root(spark), "sheenlab", *parts])
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder (reruns replace what is there)."""
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, "jobs", digest, job)


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared root, for runs that must not see earlier state."""
    base = workspace(spark, *parts)
    local = base.replace("file:", "", 1)
    if base.startswith("/") or base.startswith("file:"):
        return tempfile.mkdtemp(prefix="run-", dir=local)
    import uuid

    return f"{base}/run-{uuid.uuid4().hex}"
