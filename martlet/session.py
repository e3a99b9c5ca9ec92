"""Session settings every job relies on, and where jobs keep their tables."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings the mart needs: calendar days are UTC days, and
# adaptive execution re-plans joins from real sizes (broadcast only when the
# built side is measured small, split skewed partitions of hot keys).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to the session (idempotent)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs write their tables below it so that every executor can read them. A
    session that runs on this machine alone gets a temporary folder if none is
    named; on a cluster that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir "
                "(or call SparkContext.setCheckpointDir) to a path all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="martlet-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")
