"""Where jobs keep what they write: the shared checkpoint folder of the session.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and streaming
jobs keep their checkpoints and sink tables under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage visible to
every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one under its warehouse,
    which every executor can reach too."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None)
                            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "postlens", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage, so a
    lost executor recomputes from the checkpoint instead of from the start."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_large(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for tables that grow with the input and are joined to others of their kind.

    Spark guesses their size from that of the compressed files they come from, and would gather them on the
    driver as if they were small.  The hint has both sides of a join shuffled, unless the other side is broadcast by name."""
    return cut_lineage(df).hint("merge")
