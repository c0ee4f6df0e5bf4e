"""Reading and writing the library's tables.

A table is a Parquet location: a file or a folder, where the observation
table is partitioned by its batch stamp. Readers always pass the declared
schema; writers check the batch against it before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import OBSERVATIONS, RUN_STATE, STAMP, STATION_STATS, TABLES

# Names of the pipeline's own tables in a catalog.
PIPELINE_TABLES = {"precip_15": OBSERVATIONS, "station_missing_stats": STATION_STATS, "pipeline_state": RUN_STATE}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read an observation table (a file or a stamp-partitioned folder)."""
    return spark.read.schema(OBSERVATIONS).parquet(path)


class BatchRejected(ValueError):
    """An append was refused; the target table is unchanged."""


def check_batch_schema(batch: DataFrame, schema=OBSERVATIONS) -> None:
    """Refuse a batch with extra, missing or mistyped columns.

    Spark would otherwise cast silently on insert (1.7 stored as 1), so the
    names and types must match the table exactly; nullability is ignored.
    """
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    if sorted(want) != sorted(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise BatchRejected(f"batch columns differ from the table: missing {missing}, unexpected {extra}")


def create_observation_table(spark: SparkSession, path: str) -> None:
    """Create an empty observation table at ``path`` if none exists there (idempotent)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def highest_stamp(spark: SparkSession, path: str) -> int | None:
    """Largest batch stamp stored in an observation table, or None if empty.

    A stamp-partitioned folder answers from its partition folder names
    (metadata only); a single file is aggregated.
    """
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        stamps = []
        for st in fs.listStatus(hadoop_path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{STAMP}="):
                digits = name.split("=", 1)[1]
                if digits.lstrip("-").isdigit():
                    stamps.append(int(digits))
        return max(stamps) if stamps else None
    return read_observations(spark, path).agg(F.max(STAMP)).first()[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def append_batch(
    spark: SparkSession, batch: DataFrame, path: str, batch_ms: int | None = None, known_nonempty: bool = False
) -> DataFrame:
    """Append one normalised batch to the observation table at ``path``.

    The batch is checked before anything is written: its columns and types
    must equal the table's, it must not be empty, and its stamp must lie above
    the table's highest stamp (one writer, monotonically increasing stamps, so
    an incremental refresh can never skip a late-committed batch). The write
    appends new files under ``ingestion_timestamp_ms=<stamp>/`` only.

    The emptiness check evaluates ``batch`` up to its first row before the
    write; a caller that has already counted the batch's rows from cheaper
    metadata passes ``known_nonempty=True`` to skip it. Returns the table as
    stored after the append.
    """
    check_batch_schema(batch)
    if batch_ms is None:
        stamps = batch.agg(F.min(STAMP).alias("lo"), F.max(STAMP).alias("hi")).first()
        if stamps["lo"] is None:
            raise BatchRejected("refusing to append an empty batch")
        batch_ms = stamps["lo"]
    elif not known_nonempty and batch.isEmpty():
        raise BatchRejected("refusing to append an empty batch")
    top = highest_stamp(spark, path)
    if top is not None and batch_ms <= top:
        raise BatchRejected(f"batch stamp {batch_ms} is not above the table's highest stamp {top}")
    (
        batch.select(*OBSERVATIONS.fieldNames())
        .write.mode("append")
        .partitionBy(STAMP)
        .parquet(path)
    )
    return read_observations(spark, path)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def set_up_tables(spark: SparkSession, database: str) -> None:
    """Create the database and the pipeline's tables where they are absent; existing ones keep their rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in PIPELINE_TABLES.items():
        partitioned = f"PARTITIONED BY ({STAMP})" if STAMP in schema.fieldNames() else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet {partitioned}")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the pipeline's tables, with its type and the table's row count."""
    found = None
    for name in PIPELINE_TABLES:
        columns = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("column_type"),
                F.lit(c.isPartition).alias("partitioned"),
            )
            for position, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), 1)
        ]
        counted = spark.table(f"`{database}`.`{name}`").agg(F.count("*").alias("rows"))
        table = counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)), "rows")
        found = table if found is None else found.unionByName(table)
    return found


def register_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> list[str]:
    """Create a database and external Parquet tables over existing locations (idempotent).

    ``locations`` maps a table name (a key of ``pluvio.schemas.TABLES``) to
    its folder. The observation table is declared partitioned by its stamp.
    Paths stay the source of truth; the catalog entries only let SQL users
    address the tables by name, and re-running creates nothing twice.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, location in locations.items():
        schema = TABLES[name]
        partitioned = "PARTITIONED BY (ingestion_timestamp_ms)" if name == "precip_obs" else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet "
            f"{partitioned} LOCATION '{location}'"
        )
        if partitioned:
            spark.sql(f"MSCK REPAIR TABLE `{database}`.`{name}`")
        created.append(f"{database}.{name}")
    return created
