"""Catalog tables with readable past versions: compaction, expiry and orphan sweeps that readers never notice.

``VersionedTable`` keeps the data of one catalog table in a folder of its own.
Every write goes to a new ``write=<tag>`` folder there, and the catalog is then
pointed at it, one partition at a time. A partition is read from its old folder
or from its new one, so a read between any two steps sees all rows. Old folders
stay until no version needs them, and readers that have started finish on them.

A version is the list of partition folders that made up the table, with its
commit time. ``maintain`` compacts, then expires versions, then deletes files
that no remaining version needs.

Removals are first written down as a plan and then carried out in small batches.
If a run stops half way, the next call finishes that plan. Only folders and
versions that the same object has made are ever removed; all others stay in the plan
for the owner of the storage.
"""

from __future__ import annotations

import datetime as dt
import json
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.maintenance import DEFAULT_RETENTION, expired_versions, orphan_files
from pluvio.plans.compaction import TARGET_BYTES, partition_files, tasks_of_files, to_new_files
from pluvio.plans.maintain import list_files
from pluvio.schemas import DATA_FILES, TABLE_VERSIONS, VERSION_FILES
from pluvio.session import new_work_dir, open_writers
from pluvio.sources import storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSION_LOG = "version bigint, committed_at bigint, published boolean, folder string"
# A file's folder below the table's root, and its whole path there.
FOLDER_OF_FILE = r"/(write=[0-9a-f]+(?:/[^/]+=[^/]*)?)/[^/]+$"
PATH_BELOW_ROOT = r"/(write=[0-9a-f]+/.*)$"
REMOVALS_AT_ONCE = 500


class VersionedTable:
    """A Parquet table ``database.name`` with at most one integer partition column, made by this object."""

    def __init__(self, spark: SparkSession, database: str, name: str, schema: T.StructType, partition: str | None = None):
        self.spark, self.name, self.schema, self.partition = spark, f"`{database}`.`{name}`", schema, partition
        self.table_name = f"{database}.{name}"
        self.root = new_work_dir(spark, name)
        # Partition folders in force, by partition: "column=value", or "" without a partition column.
        self.folders: dict[str, str] = {}
        self.version = 0
        self._made: set[str] = set()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = f"PARTITIONED BY (`{partition}`)" if partition else ""
        spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet {by} LOCATION '{self.root}/empty'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def stage(self, rows: DataFrame, file_rows: int = 0) -> str:
        """Write ``rows`` to a new folder, which no version uses yet, with at most ``file_rows`` in a file (0: any number)."""
        folder = f"write={storage.unique_suffix()}"
        self._made.add(folder)
        writer = rows.select(*self.schema.fieldNames()).write.option("maxRecordsPerFile", file_rows)
        with open_writers(self.spark):
            (writer.partitionBy(self.partition) if self.partition else writer).parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, staged: str, committed_at: dt.datetime | None = None, replaced: list[int | None] | None = None) -> int:
        """Put the partitions of a staged folder in place of those that the table had, as a new version.

        Partitions named in ``replaced`` leave the table if the staged folder has no rows for them.
        """
        if self.partition:
            new = {name: f"{staged}/{name}" for name in storage.glob_names(self.spark, f"{self.root}/{staged}/{self.partition}=*")}
        else:
            new = {"": staged}
        for name, folder in new.items():
            change, part = "SET", ""
            if self.partition:
                change = "SET" if name in self.folders else "ADD"
                part = self._partition_clause(name)
            order = (part, change) if change == "SET" else (change, part)
            self.spark.sql(f"ALTER TABLE {self.name} {' '.join(order)} LOCATION '{self.root}/{folder}'")
            self.folders[name] = folder
        for value in replaced or []:
            name = f"{self.partition}={NULL_PARTITION if value is None else value}"
            if name in self.folders and name not in new:
                # The table is external, so its catalog entry goes and the files stay for older versions.
                self.spark.sql(f"ALTER TABLE {self.name} DROP {self._partition_clause(name)}")
                del self.folders[name]
        self._record(committed_at or dt.datetime.now(dt.timezone.utc))
        return self.version

    def _partition_clause(self, name: str) -> str:
        value = name.split("=", 1)[1]
        return f"PARTITION (`{self.partition}` = {'null' if value == NULL_PARTITION else value})"

    def _record(self, committed_at: dt.datetime) -> None:
        self.version += 1
        line = {"version": self.version, "committed_at": int(committed_at.timestamp() * 1e6), "published": True}
        text = "".join(json.dumps(line | {"folder": folder}) + "\n" for folder in self.folders.values())
        storage.write_text(self.spark, f"{self.root}/_versions/version={self.version}", text)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(VERSION_LOG).json(f"{self.root}/_versions/version=*")

    def versions(self) -> DataFrame:
        """The versions that can be read, as a version listing."""
        path = F.concat(F.lit(f"{self.root}/_versions/version="), F.col("version"))
        named = self._log().select("version", "committed_at", "published").distinct()
        at = F.timestamp_micros("committed_at").alias("committed_at")
        return named.select(F.lit(self.table_name).alias("table_name"), "version", at, path.alias("path"), "published").select(*TABLE_VERSIONS.fieldNames())

    def read_version(self, version: int) -> DataFrame:
        """The table as it was in a version that has not expired."""
        folders = [r.folder for r in self._log().where(F.col("version") == version).collect()]
        found = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*[f"{self.root}/{f}" for f in folders])
        return found.select(*self.schema.fieldNames())

    def compact(self, target_bytes: int = TARGET_BYTES) -> int:
        """Rewrite every partition that has several files and small ones among them; returns how many there were."""
        if not self.folders:
            return 0
        current = self.spark.createDataFrame([(f,) for f in self.folders.values()], "folder string")
        files = partition_files(self.spark, self.root).withColumn("folder", F.regexp_extract("path", FOLDER_OF_FILE, 1))
        per_folder = files.join(current, "folder", "left_semi").groupBy("folder").agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.count_if(F.col("size") < target_bytes / 2).alias("small"),
            F.greatest(F.lit(1), F.least(F.count("*") - 1, F.floor(F.sum("size") / target_bytes))).cast("int").alias("wanted"),
        )
        # One row per partition that needs work: metadata, not data.
        targets = per_folder.where("files > 1 AND small > 0").select("folder", "bytes", "wanted").collect()
        if not targets:
            return 0
        tasks = tasks_of_files([(t.bytes, t.wanted) for t in targets], int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        wanted = self.spark.createDataFrame([(t.folder, own) for t, own in zip(targets, tasks)], "folder string, tasks array<int>")
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*[f"{self.root}/{t.folder}" for t in targets])
        key = [self.partition] if self.partition else []
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        placed = rows.withColumns({"folder": F.regexp_extract("_metadata.file_path", FOLDER_OF_FILE, 1), "place": place})
        staged = self.stage(to_new_files(placed.join(F.broadcast(wanted), "folder"), self.schema.fieldNames(), tasks[-1][-1] + 1))
        after = self.spark.read.schema(self.schema).parquet(f"{self.root}/{staged}")
        sides = rows.select(*key, F.lit(1).alias("side")).unionByName(after.select(*key, F.lit(-1).alias("side")))
        if not sides.groupBy(*key).agg(F.sum("side").alias("d")).where("d != 0").isEmpty():
            raise RuntimeError(f"compaction check failed; {self.table_name} is unchanged")
        self.publish(staged)
        return len(targets)

    def maintain(self, now: dt.datetime | None = None, retention: dt.timedelta = DEFAULT_RETENTION, remove: bool = False) -> DataFrame:
        """Compact, expire old versions, then sweep files that no remaining version needs.

        Returns the removals as (action, target). Without ``remove`` they are only listed.
        """
        self._finish_removals()
        self.compact()
        now = now or dt.datetime.now(dt.timezone.utc)
        versions, files = self.versions(), list_files(self.spark, self.root)
        files = files.where(F.col("path").rlike(PATH_BELOW_ROOT)).select(*DATA_FILES.fieldNames())
        used = files.withColumn("folder", F.regexp_extract("path", FOLDER_OF_FILE, 1)).join(self._log(), "folder")
        used = used.select(F.lit(self.table_name).alias("table_name"), "version", "path").select(*VERSION_FILES.fieldNames())
        expired = expired_versions(versions, now, retention).select(F.lit("expire_version").alias("action"), F.col("path").alias("target"))
        orphans = orphan_files(files, used, versions, now, retention).select(F.lit("delete_file").alias("action"), F.col("path").alias("target"))
        plan = f"{self.root}/_removals/plan={storage.unique_suffix()}"
        # Versions go first, so that none is left whose files are gone.
        expired.unionByName(orphans).orderBy(F.col("action").desc(), "target").write.parquet(plan)
        if remove:
            storage.write_text(self.spark, f"{plan}/_wanted", "")
            self._finish_removals()
        return self.spark.read.parquet(plan)

    def _finish_removals(self) -> None:
        """Carry out plans that are wanted and not done yet. Removing a file again does no harm."""
        root = f"{self.root}/_removals"
        for name in storage.list_dirs(self.spark, root):
            if storage.exists(self.spark, f"{root}/{name}/_wanted") and not storage.exists(self.spark, f"{root}/{name}/_done"):
                removals = self.spark.read.parquet(f"{root}/{name}").orderBy(F.col("action").desc(), "target")
                for some in batched(removals.toLocalIterator(), REMOVALS_AT_ONCE):
                    self._remove([r.target for r in some])
                storage.write_text(self.spark, f"{root}/{name}/_done", "")

    def _remove(self, targets: list[str]) -> None:
        """Delete files of this object's own writes and versions. Their paths are put together from its own root."""
        fs, root = storage._fs(self.spark, self.root)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for target in targets:
            below = target.rsplit(f"/{root.getName()}/", 1)[-1]
            write, _, _ = below.partition("/")
            version = below.removeprefix("_versions/version=")
            if write in self._made or (version.isdigit() and int(version) < self.version):
                fs.delete(path(f"{self.root}/{below}"), False)
