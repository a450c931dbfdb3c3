"""Small plan helpers shared by the jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import checkpoint_root

# Largest row count of a side that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# Largest table that Spark broadcasts of its own accord while a step is materialised.
AUTO_BROADCAST_BYTES = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count is an action, so pass a cached or cheap frame. Beyond the bound
    the join is left to a shuffle, where adaptive execution splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the session's limit for automatic broadcasts to ``AUTO_BROADCAST_BYTES`` meanwhile.

    Every broadcast table is built in the driver, at several times its size. A crawl makes hundreds of
    joins, so at the usual limit its driver needs more memory the larger the tables are.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", before.strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") <= AUTO_BROADCAST_BYTES:
        yield
        return
    spark.conf.set(name, str(AUTO_BROADCAST_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the checkpointed frame."""
    checkpoint_root(df.sparkSession)
    with small_broadcasts(df.sparkSession):
        return df.checkpoint(eager=True)


def through_files(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back, for steps that are repeated.

    A checkpointed frame keeps the size that Spark estimated for it, and a join's estimate is the product of
    its sides'. If rounds join their own results, these numbers double their digits each round, up to
    megabytes each in the driver. A frame read from files has the files' size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/step-{uuid.uuid4().hex}"
    with small_broadcasts(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Persist a frame that several later steps read (memory first, disk beyond).

    Lost blocks are recomputed from the frame's lineage, which stays short
    because iterative steps cut theirs with :func:`cut_lineage`.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
