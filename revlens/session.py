"""Session settings and the shared working folder.

``build_session`` gives a SparkSession with the settings these jobs assume:
UTC session time, adaptive execution with partition coalescing and skew-join
splitting, and no web UI. On a cluster, pass the cluster's own master and keep
its ``spark.checkpoint.dir``; jobs read that folder from the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import SparkSession

from revlens.sources.files import oldest_file

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "revlens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh temporary
    folder is made and registered; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="revlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession, job: str, source: str = "", feeds: Sequence[str] = ()) -> str:
    """Where a job writes its datasets when no folder is given.

    ``revlens.output.dir`` wins when set; otherwise a ``revlens`` folder in the
    configured checkpoint folder (Spark's own part of it is new in every
    application, so it can't hold state). Inside it, one folder per job and
    source tables, the same after a restart, so that reruns overwrite or skip.

    A job that remembers which rows of its ``feeds`` (paths) it has applied gets
    a folder for these feeds, known by their oldest file. Rows that are added
    to a feed and changes to any other table leave it as it is; another feed put
    in the same place starts afresh.
    """
    base = spark.conf.get("revlens.output.dir", None) or f"{shared_dir(spark).rstrip('/').rpartition('/')[0]}/revlens"
    known_by = "\n".join([source, *(oldest_file(spark, feed) for feed in feeds)])
    return os.path.join(base, job, hashlib.sha1(known_by.encode()).hexdigest()[:10] if source else "default")
