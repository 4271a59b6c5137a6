"""Shared storage for intermediate state: checkpoints and work folders.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that need a place to
write (discovery state, snapshots when no root is given) use a fresh folder under the same
shared location: the session's checkpoint directory (``spark.checkpoint.dir``). Nothing here
ever uses a machine-local temporary folder, and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory (``spark.checkpoint.dir``).

    A single-machine session (master ``local``) without one gets a fresh folder of its own;
    on a cluster a missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tatami-checkpoints-"))
        else:
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir to a folder every executor can reach"
            )
        found = sc.getCheckpointDir()
    return found


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint directory.

    Cuts the lineage, so a lost executor recomputes nothing upstream of this point and an
    iterative plan does not grow from one round to the next. The saved result keeps its
    partitioning, so a later join on the same key reuses it.
    """
    checkpoint_dir(df.sparkSession)
    # Writing a reliable checkpoint runs a second job over the input; keeping the input
    # persisted while it runs means it is computed once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def commit_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """The one-row tables that mark finished work under ``folder``, or None while there are none.

    Any other trouble, such as a missing permission, is raised and not taken for an empty folder.
    """
    try:
        return spark.read.parquet(f"{folder}/*")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def new_run_id() -> str:
    """A sortable, unique name for one run: UTC time to the microsecond plus a random part."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tatami-work/{purpose}-{new_run_id()}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint directory and read back.

    Like :func:`checkpointed` it cuts the lineage. Spark also learns the table's true size, so later
    joins with a small one broadcast it instead of shuffling both sides.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
