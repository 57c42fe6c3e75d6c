"""A folder of published Parquet tables that switches versions all at once.

Parquet has no multi-table transaction, and overwriting a folder while reading it destroys the
data. So a publish never touches existing files: every table of a run is written to a new folder,
and only after all writes succeeded is one small manifest file appended that points each table
name at its folders. Readers resolve names through the latest manifest version. A run that fails
midway appends nothing, so the previous tables stay readable and current.

Layout under ``root``::

    _manifest/            append-only Parquet: version, table_name, path, committed_at, part
    data/<table>/load=<version>-<run>/   one partition per published part of a table

A load appends a part with its own merged rows, so it costs what its batch costs. The parts are
partitions of one table, so reading takes one scan however many loads there were, and merges them by
key. Compaction makes them one part again, and folders that no table needs any longer can then be removed.

One writer at a time is assumed (a scheduled job), as with any single-writer table format.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.merge import PART, merge_rows
from docmart.schemas import ENTITY_BY_TABLE

WRITERS = 8

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("part", T.IntegerType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hpath, fs = _on_file_system(spark, path)
    return bool(fs.exists(hpath))


def _on_file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Warehouse:
    """Published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._current: tuple[int, dict[str, tuple[str, ...]]] | None = None
        self._written: set[str] = set()

    def _load_manifest(self) -> tuple[int, dict[str, tuple[str, ...]]]:
        """The latest version and its table folders, read once and then kept up to date by this
        object's own commits (one writer at a time)."""
        if self._current is None:
            if not path_exists(self.spark, self.manifest_path):
                self._current = (0, {})
            else:
                m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
                latest = m.agg(F.max("version").alias("v"))
                rows = m.join(latest, m.version == latest.v).select(
                    "version", "table_name", "path", "part").collect()
                version = int(rows[0]["version"]) if rows else 0
                folders: dict[str, tuple[str, ...]] = {}
                for r in sorted(rows, key=lambda r: r["part"] or 0):
                    folders[r["table_name"]] = (*folders.get(r["table_name"], ()), r["path"])
                self._current = (version, folders)
        return self._current

    def refresh(self) -> None:
        """Forget the cached manifest, e.g. after another writer published."""
        self._current = None

    def version(self) -> int:
        return self._load_manifest()[0]

    def tables(self) -> dict[str, tuple[str, ...]]:
        """Current table name -> folders of its parts, oldest first."""
        return dict(self._load_manifest()[1])

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version of ``table``; an empty typed frame if it was never published and a
        schema is given, else None."""
        paths = self.tables().get(table)
        if paths is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.read_parts(table, paths, schema)

    def read_parts(self, table: str, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
        """``table`` as made up of these folders, oldest first: one row for each key."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if len(paths) == 1:
            return reader.parquet(*paths)
        entity = ENTITY_BY_TABLE[table]
        parts = reader.option("basePath", f"{self.root}/data/{table}").parquet(*paths)
        rows = parts.withColumn(PART, F.split_part("load", F.lit("-"), F.lit(1)).cast("long"))
        return merge_rows(rows, entity.key, entity.first_wins, entity.last_wins, entity.columns)

    def stage(self, frames: Mapping[str, DataFrame], sort_within: Mapping[str, list[str]] | None = None,
              partition_by: Mapping[str, list[str]] | None = None, as_text: bool = False) -> dict[str, str]:
        """Write every frame to a new folder without publishing it; returns name -> folder. With
        ``as_text`` the frames have one text column, and its values become the lines of text files."""
        run = f"{self.version() + 1:010d}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        def write(name: str) -> str:
            path = f"{self.root}/data/{name}/load={run}"
            out = frames[name]
            if sort_within and name in sort_within:
                out = out.sortWithinPartitions(*sort_within[name])
            writer = out.write.mode("errorifexists")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            self.will_write(path)
            writer.text(path) if as_text else writer.parquet(path)
            return path

        # The tables are written side by side, so a small one doesn't wait for a large one's last task.
        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            written = dict(zip(frames, pool.map(write, frames), strict=True))
        return written

    def will_write(self, path: str) -> None:
        """Note a new folder, so that ``remove_expired`` may delete it once no table needs it."""
        self._written.add(path)

    def commit(self, staged: Mapping[str, str], append: Collection[str] = ()) -> int:
        """Point the staged names at their folders in one new manifest version; returns it.

        The folders of names in ``append`` become further parts of their tables; the others replace
        what was there. Tables not named keep their current folders.
        """
        version = self.version() + 1
        before = self.tables()
        entries = before | {n: (*(before.get(n, ()) if n in append else ()), p) for n, p in staged.items()}
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(version, n, p, now, i) for n, paths in sorted(entries.items()) for i, p in enumerate(paths)]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._current = (version, entries)
        return version

    def publish(self, frames: Mapping[str, DataFrame], sort_within: Mapping[str, list[str]] | None = None,
                partition_by: Mapping[str, list[str]] | None = None, append: bool = False) -> dict[str, str]:
        """Write every frame to a new folder, then switch all names at once. With ``append`` the
        frames are further parts of their tables.

        Any write failure raises before the manifest changes.
        """
        staged = self.stage(frames, sort_within, partition_by)
        self.commit(staged, append=staged if append else ())
        return staged

    def remove_expired(self) -> list[str]:
        """Delete the folders that this object wrote and no table needs any longer; returns them.

        Folders of earlier runs stay: their readers may still be at work, so removing them is up to
        the retention rules of the storage. A folder is needed as long as one inside it is.
        """
        current = [f"{p}/" for paths in self.tables().values() for p in paths]
        expired = sorted(w for w in self._written if not any(p.startswith(f"{w}/") for p in current))
        for path in expired:
            hpath, fs = _on_file_system(self.spark, path)
            fs.delete(hpath, True)
            self._written.remove(path)
        return expired
