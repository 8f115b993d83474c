"""State tables of streams, and how streams are read and run.

A state that every micro-batch derives anew is kept in versions: micro-batch
``N`` reads the newest completed version at or below ``N`` and writes version
``N + 1``. A state of which a micro-batch touches few keys is kept as changes:
micro-batch ``N`` writes the rows it touched to the folder ``batch=N``, and the
last row of each key counts. Either way a batch that is replayed after a
failure reads what it read before and overwrites its own output, so no event
is applied twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources import sinks

#: Versions that stay: what a replay of the last micro-batch reads, its result, and one for slow readers.
KEPT_VERSIONS = 3


class VersionedState:
    """A state table in versions, of which this run removes its own old ones."""

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self.made: list[int] = []

    def before(self, batch_id: int) -> DataFrame | None:
        """State as it was before micro-batch ``batch_id``: newest version <= batch_id."""
        versions = [v for v in sinks.list_versions(self.spark, self.root) if v <= batch_id]
        return self.spark.read.parquet(sinks.version_path(self.root, versions[-1])) if versions else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish the state after micro-batch ``batch_id`` as version ``batch_id + 1``.

        Only versions that this object wrote are removed, never what an
        earlier run left.
        """
        if batch_id + 1 not in sinks.list_versions(self.spark, self.root):
            self.made.append(batch_id + 1)
        sinks.write_version(df, self.root, batch_id + 1, self.partition_by)
        while len(self.made) > KEPT_VERSIONS:
            sinks.remove_version(self.spark, self.root, self.made.pop(0))

    def current(self) -> DataFrame | None:
        """Newest completed version, or None before the first batch."""
        return sinks.read_latest(self.spark, self.root)


def write_changes(df: DataFrame, root: str, batch_id: int) -> None:
    """Keep the rows that micro-batch ``batch_id`` touched."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_changes(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """The last row of every ``key`` among all changes; no rows before the first batch."""
    if not sinks.exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(root)
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("_last")).select("_last.*")


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``, with the table's own schema.

    ``path`` is a folder of Parquet files, whatever its name, or one file, in
    which case its folder is watched for files of that name. Files count
    however old they are.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not sinks.is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None, mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)`` and stop.

    The checkpoint records which input files each batch took, so a restart
    resumes after the last committed batch.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
