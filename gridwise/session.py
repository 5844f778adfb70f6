"""Session helpers: where jobs keep their working files, and size checks.

Every job that writes an intermediate or output table puts it under the
shared folder named by the session's ``spark.checkpoint.dir`` setting, so that
all executors see it and a lost executor does not lose it.  A local-mode
session runs on one machine, so when it has no such setting a fresh folder is
made for it there; a cluster session without the setting is an error.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made on demand in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="gridwise-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the named job."""
    return f"{checkpoint_root(spark)}/gridwise/{name}/{uuid.uuid4().hex}"


def source_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of the named job for one input path, the same on every call.

    A streaming job keeps its progress there and resumes from it.
    """
    return f"{checkpoint_root(spark)}/gridwise/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def stored_once(spark: SparkSession, name: str, source: str, last: str, build: Callable[[str], object]) -> str:
    """The folder that ``build`` filled for the present files under ``source``.

    It is built on the first call only, and anew when a file of the source has changed.
    ``last`` is the table in it that ``build`` writes last; a folder without it was left
    by a run that failed and is not used.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(source)
    listed, files = path.getFileSystem(conf).listFiles(path, True), []
    while listed.hasNext():
        file = listed.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    base = source_dir(spark, name, repr(sorted(files)))
    marks = jvm.org.apache.hadoop.fs.Path(f"{base}/*/{last}/_SUCCESS")
    done = marks.getFileSystem(conf).globStatus(marks)
    if done:
        return done[0].getPath().getParent().getParent().toString()
    out = f"{base}/{uuid.uuid4().hex}"
    build(out)
    return out


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows.

    Each partition stops after ``max_rows + 1`` rows, so the check stays cheap
    even when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


# Rows of a side that may be shipped whole to every task.  A grid-join window
# row is a few dozen bytes, so this keeps a broadcast side under ~100 MB.
BROADCAST_MAX_ROWS = 2_000_000


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the data, so that the join is always a shuffle.

    Left alone, Spark broadcasts what seems small.  In a job of many joins that adds up in
    the driver, where the tables are several times as large as in their files.
    """
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small but compute-heavy input over all cores.

    Small tables are often stored as one file and so read as one partition;
    when each row then costs real work (polygon parsing, exact geometry
    tests), a round-robin shuffle of the few rows first lets every core
    share the work.  Inputs that already have enough partitions are left
    alone, and so is any plan that already shuffles.  Apply it to the small
    input itself, before joins.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "Exchange" in plan:
        # Its partitioning is already set by a shuffle; asking for the
        # partition count would run the upstream stages, so leave it.
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
