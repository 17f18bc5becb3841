"""Stored tables that change in one step.

Rows are written to a new folder, one subfolder per partition value. A numbered
manifest, written last, names the folder that holds each partition now; readers
follow the newest one. So a job that stops halfway changes nothing, readers of
an older version are not disturbed, and a job may read the table it rewrites.
``expire_versions`` keeps the latest versions and drops what only older ones use.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Manifests and run folders that this process wrote.
_made_here: set[str] = set()


def _located(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def stored_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's readable versions, ascending."""
    fs, folder = _located(spark, f"{path}/manifests")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n) for n in names if n.isdigit())


def _manifest(spark: SparkSession, path: str, number: int) -> dict:
    fs, place = _located(spark, f"{path}/manifests/{number}")
    stream = fs.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def newest_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of the table's newest version (0 before the first) and its manifest: the run that wrote each partition."""
    number = max(stored_versions(spark, path), default=0)
    return number, _manifest(spark, path, number) if number else {}


def publish(spark: SparkSession, path: str, number: int, partitions: dict) -> None:
    """Write manifest ``number`` under another name and rename it; a number that another job took is refused."""
    fs, draft = _located(spark, f"{path}/manifests/draft-{uuid.uuid4().hex}")
    final = _located(spark, f"{path}/manifests/{number}")[1]
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(partitions).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{path}: another job published version {number}")
    _made_here.add(f"{path}/manifests/{number}")


def write_version(df: DataFrame, path: str, by: str, replaced: Iterable | None = None) -> None:
    """Publish a new version of the table at ``path``, partitioned by column ``by``.

    Without ``replaced`` the rows of ``df`` are the whole new table. With it,
    only the partitions of those values and those in ``df`` are replaced; a
    listed value without rows loses its partition.
    """
    spark = df.sparkSession
    number, before = newest_version(spark, path)
    run = f"{number + 1}-{uuid.uuid4().hex}"
    # Even output files: a large partition is split over tasks, small ones share a task.
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(f"{path}/rows/run={run}")
    _made_here.add(f"{path}/rows/run={run}")
    fs, folder = _located(spark, f"{path}/rows/run={run}")
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    written = {name: run for name in names if name.startswith(f"{by}=")}
    gone = None if replaced is None else {str(value) for value in replaced}
    kept = {} if gone is None else {name: r for name, r in before.items() if unquote(name.partition("=")[2]) not in gone}
    publish(spark, path, number + 1, kept | written)


def read_version(spark: SparkSession, path: str, schema: StructType, number: int | None = None) -> DataFrame:
    """Version ``number`` of the table at ``path``, by default the newest; no rows before its first one."""
    partitions = _manifest(spark, path, number) if number else newest_version(spark, path)[1]
    if not partitions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/rows/run={run}/{name}" for name, run in partitions.items()]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.fieldNames())


def expire_versions(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Keep the latest ``keep`` versions and remove what only older ones use.

    A partition that a kept version shares stays, and so does everything that no
    manifest names yet, since a writer may be at work on it. Only what this
    process wrote itself is removed; the paths of older leftovers are returned,
    for the owner of the store to delete. Expiring again finds nothing more.
    """
    if keep < 1:
        raise ValueError("keep at least one version")
    numbers = stored_versions(spark, path)
    used = {(run, name) for n in numbers[-keep:] for name, run in _manifest(spark, path, n).items()}
    old = {n: _manifest(spark, path, n) for n in numbers[:-keep]}
    left = []

    def remove(place: str, made_as: str) -> None:
        fs, target = _located(spark, place)
        if made_as not in _made_here:
            left.append(place)
        elif fs.exists(target):
            fs.delete(target, True)

    # Manifests go first: a version is gone before its rows are.
    for n in old:
        remove(f"{path}/manifests/{n}", f"{path}/manifests/{n}")
    for run, name in sorted({(run, name) for manifest in old.values() for name, run in manifest.items()} - used):
        remove(f"{path}/rows/run={run}/{name}", f"{path}/rows/run={run}")
    return left
