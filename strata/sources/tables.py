"""Reading input tables and choosing where a job writes its outputs."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the shared folder under which jobs write their runs.
WORKSPACE_CONF = "spark.strata.workspace.dir"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The input table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Taken from the ``spark.strata.workspace.dir`` session setting; otherwise a
    ``strata`` folder under the cluster's ``spark.checkpoint.dir`` (a shared
    location by convention); otherwise, on a single machine only, under
    ``spark.sql.warehouse.dir``, as executors elsewhere may not see that folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            root = f"{ckpt.rstrip('/')}/strata"
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/strata"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``.

    Runs never write into an earlier run's folder, so a failed run cannot
    damage what an earlier run published, and nothing has to be deleted.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; only when it is
    unset (e.g. a bare local session) is a folder under the workspace used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the actions of a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
