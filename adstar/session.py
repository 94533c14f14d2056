"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime
# sizes (small dimension sides become broadcasts, skewed partitions are split) and
# coalesces small shuffle partitions; UTC keeps timestamps unambiguous. The jobs build
# large column expressions, and recording the Python call site of every column
# (an error-reporting aid) costs several JVM round trips per column, so it is off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app: str = "adstar", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (plus ``conf``); for command-line use."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a folder under ``spark.sql.warehouse.dir`` is registered instead,
    which executors share too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs"
        log.warning("spark.checkpoint.dir is unset; using %s", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
