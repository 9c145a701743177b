"""Working folders for jobs that stage or land intermediate tables.

They live under the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage that survives the loss of any
executor.  Only a local-mode session without one gets a private temporary
folder.  Each call returns a new, empty folder, so concurrent jobs never share
one and lazily returned DataFrames keep their files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tidemark.sources.locations import Location


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a shared folder; working tables are written there")
    return sc.getCheckpointDir()


def scratch(spark: SparkSession, purpose: str) -> Location:
    """A fresh folder under the checkpoint directory, named after its purpose."""
    return Location.folder(f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}")
