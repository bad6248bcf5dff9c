"""Session settings and the shared working folder.

Jobs that write (stores, manifests, checkpoints, staged tables) put their
files below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is on shared storage, so any executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .sources.fs import written_folders

# Settings every job relies on: adaptive execution re-plans joins by measured
# size (broadcasting only what is small at run time), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "subpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing to a machine-local folder
    would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/subpulse/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Python UDFs refer to functions of this package, so the workers must be
    able to import it.  Where it is installed on the cluster this changes
    nothing; otherwise a zip of the package is added to the context's Python
    files once per context.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="subpulse-pkg-"), "subpulse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df, label: str):
    """Write ``df`` once as Parquet to a fresh folder below the checkpoint
    root and read it back: one job, and the lineage is cut there (a reliable
    ``checkpoint`` would compute the plan twice unless it was cached)."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_once(df, label: str, source: str):
    """Like :func:`materialize`, but read again what an earlier call wrote from
    the same files.  ``df`` must depend on the Parquet files of ``source`` and
    on what ``label`` names, and on nothing else; files count as the same while
    their paths, sizes and times of change are."""
    spark = df.sparkSession
    files = spark.read.parquet(source).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    seen = files.agg(F.count("*").alias("n"), F.hex(F.bit_xor(F.xxhash64(*files.columns))).alias("version")).first()
    label = f"{label}-{seen.n}-{seen.version}"
    written = written_folders(spark, f"{checkpoint_root(spark)}/subpulse/{label}-")
    return spark.read.parquet(written[0]) if written else materialize(df, label)
