"""Spark session set-up shared by every job of the upgrade."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts so a bad value fails instead of
# turning into NULL, UTC so dates never shift, AQE so skewed tenants and
# hot keys are split at run time.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` is only set when given, so a cluster launcher keeps control of it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """Return the checkpoint folder, naming a local one only when the cluster set none.

    On a cluster ``spark.checkpoint.dir`` points at shared storage and is used
    as is; a private folder is only chosen for local runs such as tests. With
    ``required`` false a cluster without the setting is left alone (jobs that
    never checkpoint still run) and None is returned.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    existing = sc.getCheckpointDir()
    if existing:
        return current or existing
    if current:
        sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        if required:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        return None
    path = tempfile.mkdtemp(prefix="ledgerlift-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    base = base[len("file:"):] if base.startswith("file:") else base
    return os.path.join(base, name)


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for results that outlive the session, such as backups and upgraded databases.

    ``spark.ledgerlift.output.dir`` names their shared location. Without it they lie
    under the checkpoint folder and last only as long as that does.
    """
    base = spark.conf.get("spark.ledgerlift.output.dir", None)
    return f"{base.rstrip('/')}/{name}" if base else scratch_dir(spark, name)


def fingerprint(path: str) -> str:
    """Short name of an input location, the same from every session and working folder."""
    full = path if "://" in path else os.path.abspath(path.removeprefix("file:"))
    return hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:12]
