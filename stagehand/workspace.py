"""Where jobs put the folders and tables they create.

On a cluster every executor must see the same folder, so the shared location comes from the
session's ``spark.checkpoint.dir`` setting. A session without that setting gets a private
folder only when it runs in local mode (tests, notebooks); a cluster session must name one.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``, setting one only in local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its output"
            )
        root = tempfile.mkdtemp(prefix="stagehand-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", job)
    path = f"{shared_root(spark)}/stagehand/{safe}/{uuid.uuid4().hex[:12]}"
    if "://" not in path and (spark.sparkContext.master or "").startswith("local"):
        os.makedirs(path, exist_ok=True)
    return path


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
