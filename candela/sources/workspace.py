"""Where jobs write their tables and checkpoints.

Stored layers and streaming checkpoints live under the shared folder the
session names in ``spark.checkpoint.dir``, so that every executor sees them and
a lost executor never takes data with it.  Only a local-mode session without
that setting gets a fresh temporary folder, which also becomes the
SparkContext's checkpoint folder so that ``DataFrame.checkpoint`` and MLlib use
the same place.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Temporary folders made for local sessions without the setting, per application.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs only."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    path = path or _LOCAL_DIRS.get(sc.applicationId)
    if not path:
        jdir = sc._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="candela-")
        _LOCAL_DIRS[sc.applicationId] = path
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, *inputs) -> str:
    """The folder for tables derived from these inputs, the same in every run."""
    name = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tables-{name}"
