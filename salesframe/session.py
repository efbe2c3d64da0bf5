"""Where a job keeps the tables it writes for itself, and how wide its
shuffles are.

Jobs that quarantine rows or cut lineage write into the shared folder the
cluster names in ``spark.checkpoint.dir``.  On a local master without that
setting a fresh folder is made for the session; on a cluster the setting is
required, because a machine-local folder would not survive a lost executor.

Submitted jobs size their shuffles from the input: about one shuffle
partition per 256 MiB read keeps each task's share within executor memory
at any scale, unless the submitter chose a value.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="salesframe-")
        spark.conf.set(_CONF, found)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared folder for one run of ``purpose``."""
    return os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe
    from lost executors."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as one file to the shared folder and read back, for small
    join sides: Spark then plans with their real size."""
    path = run_dir(df.sparkSession, purpose)
    df.repartition(1).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TARGET_PARTITION_BYTES = 256 << 20
MIN_SHUFFLE_PARTITIONS = 200


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path``, from the file listing only
    (the binary-file source reads no content when only ``length`` is kept)."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    total = sizes.select(F.sum("length")).first()[0]
    return int(total or 0)


def size_shuffles(spark: SparkSession, total_bytes: int) -> int | None:
    """Set ``spark.sql.shuffle.partitions`` to about one partition per
    256 MiB of input (at least 200) unless the submitter set it; adaptive
    execution then coalesces the small ones.  Returns the value set, or None
    when the setting was left as submitted."""
    if spark.sparkContext.getConf().contains(SHUFFLE_PARTITIONS):
        return None
    partitions = max(MIN_SHUFFLE_PARTITIONS, -(-total_bytes // TARGET_PARTITION_BYTES))
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    return partitions
