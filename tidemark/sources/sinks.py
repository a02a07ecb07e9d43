"""Writing result tables and finding the shared folder to write them in.

Jobs that keep tables between runs write under a root folder given by the
caller. When a caller has no folder of its own, the shared folder named by the
session's ``spark.checkpoint.dir`` is used, so every executor sees the same
files and a lost executor never takes a table with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; the others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names under ``path`` on its own file system; none if it does not exist. Other errors are raised."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``, on whatever file system that is."""
    return any(n == "_SUCCESS" or not n.startswith((".", "_")) for n in _listed(spark, path))


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in _listed(spark, path) if n.startswith("version-"))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version's folder.

    Earlier versions stay as they are, so ``df`` may read the current one, and a stop part way
    leaves the table as it was. Removing old versions is left to the storage's own rules.
    """
    seen = _versions(df.sparkSession, path)
    folder = f"{path}/version-{int(seen[-1].split('-')[1]) + 1 if seen else 0:010d}"
    df.write.partitionBy(*partition_by or []).parquet(folder)
    return folder


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before the first."""
    for version in reversed(_versions(spark, path)):
        if "_SUCCESS" in _listed(spark, f"{path}/{version}"):
            return spark.read.parquet(f"{path}/{version}")
    return None


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Used before a job adds to a table that ``df`` was read from.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str, **options: int) -> DataFrame:
    """Write ``df`` to the shared folder, with ``options`` of the Parquet writer, and read it back.

    Used for narrow results that are dear to compute and read more than once: no
    lost executor takes them along, and nothing is computed twice.
    """
    path = run_folder(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
