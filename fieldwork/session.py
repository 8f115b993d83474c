"""Session helpers: the shared work folder and per-run output folders."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must see this folder, so checkpoints, published tables and
    stream state go there. A local session without the setting gets a fresh
    temporary folder; a cluster session without it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="fieldwork-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, so that driver and executors mean the same place."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = filesystem.makeQualified(target).toString()
    return "file://" + uri.removeprefix("file:") if re.match("file:/(?!/)", uri) else uri


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    base = shared_folder(spark)
    folder = f"{base}/fieldwork/{job}/{uuid.uuid4().hex}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder


def publish_folder(spark: SparkSession, job: str, tables: str) -> str:
    """The one folder under the shared folder where ``job`` publishes for a table folder, so that a rerun replaces."""
    tables_key = hashlib.sha1(qualified(spark, tables).encode()).hexdigest()[:16]
    return f"{qualified(spark, shared_folder(spark))}/fieldwork/published/{job}/{tables_key}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python on executors (archives and workbooks)
    call this; the package travels as a zip through ``addPyFile``.
    """
    import io
    import zipfile

    import fieldwork

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(fieldwork.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    from fieldwork.sources.workbooks import write_bytes

    target = f"{qualified(spark, shared_folder(spark))}/fieldwork/pyfiles/fieldwork-{digest}.zip"
    write_bytes(target, data)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def free_spare_memory() -> None:
    """Return to the system what this process has freed but keeps in reserve.

    Python workers live on between steps, and what one step leaves in reserve
    would add to what the next ones take.
    """
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than GNU's have none
    if trim:
        trim(0)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Later steps read the files instead of recomputing ``df``, also after a
    lost executor, and joins on them can split a hot key.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs call this on an intermediate that several later steps read (the
    status batch, the replayed batches), so the export history is scanned
    once, and a lost executor re-reads the checkpoint instead of rescanning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
