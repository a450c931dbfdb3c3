"""Intermediate tables in the shared folder."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame

from crawlsift.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet under ``spark.checkpoint.dir`` and read it back.

    This takes a fraction of a checkpoint's space. What was shuffled to make the frame isn't needed any
    more, but Spark deletes shuffle files only after its driver has collected garbage. That is asked for
    here, so that the cluster's disks hold one step's shuffles at a time: once to let go of Python's
    handles, and again for what they held.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    del df
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)
    return spark.read.parquet(path)
