"""Session-level helpers: where jobs keep intermediate and published data.

On a cluster the shared folder named by ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory) is the only place jobs write to unless a
caller passes an explicit output root.  A local session without one gets a
fresh temporary folder; a cluster session without one is an error, because
executor-local folders do not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_ROWS = 1 << 18


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    The session setting wins.  Only a local session without one gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS ...) that every executor can reach")
    root = tempfile.mkdtemp(prefix="tagstar-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tagstar-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative operators (graph propagation, PageRank) and where a
    later step must see exactly the same rows as an earlier one.  The data
    survives executor loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(df: DataFrame) -> DataFrame:
    """``df`` materialised, to be sent whole to every task of a join when it has at most ``SMALL_ROWS`` rows.

    A larger one is joined by key, where adaptive execution splits frequent keys.
    """
    kept = cut_lineage(df)
    return F.broadcast(kept) if kept.count() <= SMALL_ROWS else kept
