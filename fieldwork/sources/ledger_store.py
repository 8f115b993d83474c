"""A status ledger of which an update writes only the rows that it changes.

A version of the ledger is a small manifest. It names, for every wave, a base
with the wave's rows at some time and the changes made since, oldest first.
An update adds one folder of changed rows and a manifest that carries
everything else over by reference. Manifests are numbered and created only
where none exists yet, so of two writers that want the same number one is
told to start again from what the other published, and readers see all of an
update or nothing.

Now and then a wave's base and changes are folded into a new base, bucketed by
respondent, which later updates join without shuffling it. Nothing is deleted
here: :meth:`LedgerStore.unused_folders` lists what the newest versions no
longer refer to, for the storage's own clean-up.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import qualified
from fieldwork.sources.tables import SCHEMAS

#: Changes of a wave after which an update folds them into a new base.
FOLD_AFTER = 16
_COLUMNS = [c.split()[0] for c in SCHEMAS["wave_ledger"].split(", ")]


@dataclass(frozen=True)
class WaveFiles:
    """Where a wave's rows are."""

    base: str | None = None
    buckets: int = 0  # none if the base is a plain table, which may hold other waves too
    changes: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    number: int
    waves: dict[str, WaveFiles]


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content, unless there is one already; says whether it did."""
    jvm = spark.sparkContext._jvm
    partial = f"{path}.{uuid.uuid4().hex}"
    target, source = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(partial)
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    stream = target.getFileSystem(configuration).create(source, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if path.startswith("file:"):
            os.link(partial.removeprefix("file://"), path.removeprefix("file://"))
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), configuration)
            context.rename(source, target, spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
            return True
    except FileExistsError:
        return False
    except Exception as err:
        if "FileAlreadyExists" in str(err):
            return False
        raise
    finally:
        target.getFileSystem(configuration).delete(source, False)
    return True


class LedgerStore:
    """The ledger under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualified(spark, root.rstrip("/"))

    def _names(self) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return sorted(n for n in names if n.endswith(".json"))

    def versions(self) -> list[int]:
        """Numbers of all published versions."""
        return [int(name.removesuffix(".json")) for name in self._names()]

    def version(self, number: int | None = None) -> Version:
        """One version, the newest by default; before the first there is an empty one."""
        if number is None:
            number = max(self.versions(), default=0)
        if not number:
            return Version(0, {})
        text = self.spark.read.text(f"{self.root}/versions/{number:012d}.json", wholetext=True).first()[0]
        waves = {wave: WaveFiles(f["base"], f["buckets"], tuple(f["changes"])) for wave, f in json.loads(text).items()}
        return Version(number, waves)

    def _create(self, number: int, waves: dict[str, WaveFiles]) -> bool:
        text = json.dumps({wave: asdict(files) for wave, files in waves.items()}, indent=1)
        return create_once(self.spark, f"{self.root}/versions/{number:012d}.json", text)

    def adopt(self, path: str) -> Version:
        """Start from a plain ledger table, which stays where it is and is never written to."""
        table = self.spark.read.schema(SCHEMAS["wave_ledger"]).parquet(path)
        waves = [r.wave for r in table.select("wave").where("wave is not null").distinct().collect()]  # a handful
        if not self._create(1, {wave: WaveFiles(qualified(self.spark, path)) for wave in waves}):
            raise ValueError(f"there is a ledger under {self.root} already")
        return self.version(1)

    def _base(self, wave: str, files: WaveFiles) -> DataFrame:
        if files.base is None:
            return self.spark.createDataFrame([], SCHEMAS["wave_ledger"])
        if not files.buckets:
            return self.spark.read.schema(SCHEMAS["wave_ledger"]).parquet(files.base).where(F.col("wave") == wave)
        # Only a table of the catalogue lets Spark use buckets; it is a view of the folder, whoever wrote it.
        name = _table_name(files.base)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({SCHEMAS['wave_ledger']}) USING parquet CLUSTERED BY (respondent_id) "
            f"SORTED BY (respondent_id) INTO {files.buckets} BUCKETS LOCATION '{files.base}'"
        )
        return self.spark.table(name)

    def _changed(self, files: WaveFiles) -> DataFrame | None:
        """The last change of every respondent that has any."""
        parts = [self.spark.read.schema(SCHEMAS["wave_ledger"]).parquet(c).withColumn("_at", F.lit(i)) for i, c in enumerate(files.changes)]
        if len(parts) < 2:
            return parts[0].drop("_at") if parts else None
        rows = functools.reduce(DataFrame.unionAll, parts)
        last = rows.groupBy("respondent_id").agg(F.max_by(F.struct(*_COLUMNS), "_at").alias("_row"))
        return last.select("_row.*")

    def layers(self, wave: str, version: Version | None = None) -> list[DataFrame]:
        """The wave's rows in layers with one row a respondent; a row hides that of later layers."""
        files = (version or self.version()).waves.get(wave, WaveFiles())
        base, changed = self._base(wave, files), self._changed(files)
        if not files.buckets:
            base = base.dropDuplicates(["respondent_id"])  # tables from elsewhere may repeat rows
        return [base] if changed is None else [changed, base]

    def rows(self, wave: str, version: Version | None = None) -> DataFrame:
        """The wave's ledger rows."""
        files = (version or self.version()).waves.get(wave, WaveFiles())
        base, changed = self._base(wave, files), self._changed(files)
        if changed is None:
            return base
        return base.join(changed.select("respondent_id"), "respondent_id", "left_anti").select(_COLUMNS).unionAll(changed)

    def read(self, version: Version | None = None) -> DataFrame:
        """The whole ledger."""
        version = version or self.version()
        empty = self.spark.createDataFrame([], SCHEMAS["wave_ledger"])
        return functools.reduce(DataFrame.unionAll, [self.rows(wave, version) for wave in version.waves], empty)

    def _publish(self, wave: str, build: Callable[[Version], WaveFiles]) -> Version:
        """Publish what ``build`` makes of the newest version, again if another writer changed the wave meanwhile."""
        current = self.version()
        files = build(current)
        while not self._create(current.number + 1, {**current.waves, wave: files}):
            newer = self.version()
            if newer.waves.get(wave) != current.waves.get(wave):
                files = build(newer)
            current = newer
        return self.version(current.number + 1)

    def update(self, wave: str, changes: Callable[[list[DataFrame]], DataFrame], fold_after: int = FOLD_AFTER) -> DataFrame:
        """Publish the changed rows that ``changes`` derives from the wave's layers, and return them.

        The rows are whole ledger rows, one a respondent, and may have further
        columns. If another writer updates the wave at the same time, they are
        derived again from what it published. An error publishes nothing.
        """
        written = []

        def build(version: Version) -> WaveFiles:
            folder = f"{self.root}/changes/{uuid.uuid4().hex}"
            rows = changes(self.layers(wave, version))
            rows.write.parquet(folder)
            written.append((folder, rows.schema))
            files = version.waves.get(wave, WaveFiles())
            return replace(files, changes=(*files.changes, folder))

        published = self._publish(wave, build)
        if len(published.waves[wave].changes) >= fold_after:
            self.fold(wave)
        folder, schema = written[-1]
        return self.spark.read.schema(schema).parquet(folder)

    def fold(self, wave: str, buckets: int | None = None) -> Version:
        """Fold the wave's base and changes into a new base, bucketed and sorted by respondent.

        A join leaves the buckets as they are if there are no fewer than
        ``spark.sql.shuffle.partitions``, which is the default number.
        """
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

        def build(version: Version) -> WaveFiles:
            folder = f"{self.root}/bases/{uuid.uuid4().hex}"
            rows = self.rows(wave, version).dropDuplicates(["respondent_id"]).repartition(count, "respondent_id")
            writer = rows.write.bucketBy(count, "respondent_id").sortBy("respondent_id").option("path", folder)
            writer.format("parquet").saveAsTable(_table_name(folder))
            return WaveFiles(folder, count)

        return self._publish(wave, build)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Folders of this store that none of the ``keep`` newest versions refers to."""
        used = [self.version(n) for n in self.versions()]
        folders = [{f for w in v.waves.values() for f in (w.base, *w.changes) if f and f.startswith(self.root)} for v in used]
        return sorted(set().union(*folders[:-keep]) - set().union(*folders[-keep:]))


def _table_name(folder: str) -> str:
    return f"fieldwork_ledger_{hashlib.sha1(folder.encode()).hexdigest()[:24]}"
