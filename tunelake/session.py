"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and outputs below it, so
    that every executor (and a restarted driver) sees the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tunelake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder so ``DataFrame.checkpoint`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/tunelake/rdd-checkpoints")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger tables are joined by shuffle.

    The side is cached first so the count and the join read it once.
    """
    df = df.cache()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


_SHIPPED: set[int] = set()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` through the Hadoop file system (local, HDFS, object stores)."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the ``--py-files`` mechanism).

    Arrow-batched stages call functions of this package on executors. The
    package is zipped in memory once per SparkContext, written to the shared
    folder and added with ``addPyFile``; nothing is done when the context
    already has it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    includes = getattr(sc, "_python_includes", None) or []
    if any(os.path.basename(p).startswith("tunelake-") for p in includes):
        _SHIPPED.add(id(sc))
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tunelake", os.path.relpath(full, root)))
    target = f"{shared_dir(spark)}/tunelake/pyfiles/tunelake-{uuid.uuid4().hex[:8]}.zip"
    write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
