"""Session helpers: time zone and the shared folder jobs write into.

Jobs that materialise results (the nightly aggregation, ingest, report
build, streams) write under the cluster's checkpoint folder, which must be
shared storage visible to every executor.  The folder is taken from the
session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
a run only creates a folder of its own inside it and never deletes anything
it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as match times are UTC epochs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a local master with no folder configured, a fresh temporary folder is
    made and registered (single machine, so local disk is shared).  On a
    cluster with none configured this raises, as a machine-local folder would
    be invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivalry-checkpoints-"))
    return sc.getCheckpointDir()


def fixed_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` that later runs and other sessions find again.

    It lies in the folder that ``spark.checkpoint.dir`` names; where that is
    not set, in the session's own checkpoint folder, which ends with it.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/rivalry/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rivalry/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan reads one expensive intermediate more than once
    (branches of an ordered scan, passes of an iterative trainer): the
    intermediate is computed once, in one job, and a lost executor re-reads
    the written files instead of recomputing them from the match scan.
    Reading back prunes columns like any Parquet scan.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
