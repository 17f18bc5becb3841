"""Session-level helpers: where jobs store their tables, bounded broadcasts."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.ledgerlake.store"

# Largest row count a lookup table may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Taken from ``spark.checkpoint.dir``, the shared folder a cluster names.
    Only a single-machine ``local`` master without one gets a fresh folder of
    its own; a cluster without one is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write.

    Uses ``spark.ledgerlake.store`` when set, otherwise a folder beside the
    session's checkpoints (see ``checkpoint_dir``).
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/ledgerlake"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job's stored tables for one input folder.

    Keyed by the input folder so that runs over different inputs never mix.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{job}/{tag}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Counts at most ``max_rows + 1`` rows; a larger side is returned unmarked,
    so the join falls back to a shuffle join instead of flooding executors.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_values(df: DataFrame, col: str, max_values: int, what: str) -> list:
    """Distinct values of ``col`` for use as literals, refusing more than ``max_values``.

    Meant for small domains (months, channels, levels); a larger domain is an
    error rather than a silent cut.
    """
    rows = df.select(col).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"{what}: more than {max_values} distinct values")
    return [r[0] for r in rows]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Needed before overwriting files that ``df`` itself reads.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
