"""Session helpers: where jobs keep their own tables and checkpoints.

Jobs that must cut lineage (iterative graph work) or keep state between runs
(report tables, snapshots) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a ``local[...]`` session without it gets a private temporary
folder, since there every task runs on the one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_KEY = "spark.adlens.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="adlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Folder for the tables jobs keep between runs (reports, snapshots).

    ``spark.adlens.workDir`` wins when set; otherwise a folder beside the
    checkpoints is used.
    """
    configured = spark.conf.get(_WORK_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    path = base.rstrip("/") + "/adlens-tables"
    spark.conf.set(_WORK_KEY, path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, for one job's outputs."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def tune(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    The log has 89 columns and every tag, id list and cell is a wide
    expression over many of them.  Catalyst's constraint propagation
    substitutes such aliased expressions into every inferred constraint and
    grows superlinearly on these plans (driver memory runs out while
    planning), so it is switched off; the filters it would infer (NOT NULL
    on join keys) are written explicitly where they matter.  Adaptive
    execution is kept on for skewed joins and partition coalescing.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
