"""Spark session defaults and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # page bodies can be tens of kilobytes: keep Arrow batches to the Python pass small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "crawlsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop), a fresh
    folder is created and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="crawlsift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, name: str) -> str:
    """The lasting place of outputs called ``name``: under ``crawlsift.output.dir`` or else the checkpoint folder."""
    return os.path.join(spark.conf.get("crawlsift.output.dir", None) or checkpoint_root(spark), name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's outputs."""
    return os.path.join(output_folder(spark, name), uuid.uuid4().hex)
