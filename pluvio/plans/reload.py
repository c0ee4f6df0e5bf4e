"""Loading of archived fetch runs where a later fetch of a date range replaces the earlier one.

Runs load in the order in which they were fetched. A run that received all
records the API declared removes what earlier runs of the dataset brought for
its days. Nothing is written and removed again: for each day of a dataset the
last run that replaced it is known before the write, so only the rows that
remain are stored.

``reload_archive`` loads one archive into a new table. ``ReloadedTable`` takes
further archives later, and rewrites only the batches that lose rows to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.columns import MS_PER_DAY, iso_to_millis, utc_day
from pluvio.plans.ingest import now_ms
from pluvio.plans.versioned import VersionedTable
from pluvio.schemas import OBSERVATION_COLUMNS, OBSERVATIONS, STAMP
from pluvio.session import shared_dir
from pluvio.sources.pages import ingest_records, normalize_records, parse_pages, requests_from_metadata, successful_runs
from pluvio.sources.tables import append_batch, create_observation_table, highest_stamp, read_observations

LOADED_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("first_fetch", T.TimestampType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField(STAMP, T.LongType()),
    ]
)


def _day(text: str) -> Column:
    return F.when(F.length(text) == 10, utc_day(iso_to_millis(text)))


def loaded_runs(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Runs that load records: run_id, dataset_id, first_fetch, first_day, last_day and ``complete``."""
    received = requests.groupBy("run_id").agg(
        F.sum("records").alias("records"), F.max_by("count_in_force", "k").alias("declared")
    )
    about = pages.groupBy("run_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.min("fetched_at").alias("first_fetch"),
        F.min("page_offset").alias("first_offset"),
        _day(F.min("start_date")).alias("first_day"),
        _day(F.min("end_date")).alias("last_day"),
    )
    loaded = received.where("records > 0").join(successful_runs(requests), "run_id", "left_semi").join(about, "run_id")
    complete = F.coalesce((F.col("first_offset") == 1) & (F.col("records") == F.col("declared")), F.lit(False))
    return loaded.select("run_id", "dataset_id", "first_fetch", "first_day", "last_day", complete.alias("complete"))


def in_load_order(runs: DataFrame) -> DataFrame:
    """Number the runs from 0 by first fetch and run_id, as ``position``.

    The runs are sorted in parallel; only the sizes of the sorted parts, one
    row each, are added up in one task.
    """
    order = ["first_fetch", "run_id"]
    ranked = runs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    # The upper bits of the id number the part, the lower 33 bits the row in it.
    ranked = ranked.withColumns({"part": F.shiftright("id", 33), "place": F.col("id").bitwiseAND((1 << 33) - 1)}).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ranked.join(sizes, "part").withColumn("position", F.col("before") + F.col("place")).drop("id", "part", "place", "before")


def replaced_days(runs: DataFrame) -> DataFrame:
    """For each dataset and day, the position of the last complete run that covers it."""
    covering = runs.where(F.col("complete") & (F.col("first_day") <= F.col("last_day")))
    days = covering.select("dataset_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "position")
    return days.groupBy("dataset_id", "day").agg(F.max("position").alias("replaced_at"))


def _with_replacement(rows: DataFrame, runs: DataFrame, key: str) -> DataFrame:
    """Rows with their run's place in the load order, and whether a later run has replaced them."""
    placed = rows.join(runs.select(key, "dataset_id", "position"), key).withColumn("day", utc_day("date"))
    last = placed.join(replaced_days(runs), ["dataset_id", "day"], "left")
    return last.withColumn("replaced", F.coalesce(F.col("position") < F.col("replaced_at"), F.lit(False)))


def reload_archive(spark: SparkSession, pages: DataFrame, table: str, clock_ms: int | None = None) -> DataFrame:
    """Load archived fetch runs into a new observation table, each range as last fetched completely.

    Failed runs and runs without records change nothing, and an incomplete run
    only adds its records. Rows without a date are never replaced, nor are
    repeats within a run. Stamps rise in load order, one for each run. Returns
    the stored rows with their run id; without any records the table is empty.
    """
    shared_dir(spark)
    requests = requests_from_metadata(parse_pages(pages)).checkpoint()
    runs = in_load_order(loaded_runs(pages, requests)).checkpoint()
    top = highest_stamp(spark, table)
    first = max(clock_ms if clock_ms is not None else now_ms(), top + 1 if top is not None else 0)

    left = _with_replacement(normalize_records(ingest_records(pages, requests)), runs, "run_id").where("NOT replaced")
    batch = left.withColumn(STAMP, F.col("position") + F.lit(first)).select(*OBSERVATION_COLUMNS)

    create_observation_table(spark, table)
    append_batch(spark, batch.hint("rebalance", STAMP), table, batch_ms=first, known_nonempty=True)
    stored = read_observations(spark, table).where(F.col(STAMP) >= F.lit(first))
    return stored.join(runs.select("run_id", (F.col("position") + F.lit(first)).alias(STAMP)), STAMP).select("run_id", *OBSERVATION_COLUMNS)


class ReloadedTable:
    """Observations of many archives, each date range as last fetched completely.

    Archives may arrive in any order, as long as each holds whole runs: the rows
    are those that ``reload_archive`` gives for all archives together. A run that is
    already loaded is left out. Stamps rise in load order within one archive, and
    lie above those of the archives before. Each batch changes in one step; use
    ``observations.read_version`` where all batches must be from the same load.

    If a load fails half way, load the same archive again. Batches that the failed one
    has left are not in the list of runs, and go.
    """

    def __init__(self, spark: SparkSession, database: str, name: str = "observations"):
        self.spark = spark
        self.observations = VersionedTable(spark, database, name, OBSERVATIONS, STAMP)
        self.runs = VersionedTable(spark, database, f"{name}_runs", LOADED_RUNS)

    def read(self) -> DataFrame:
        """The observations with their run id."""
        return self.observations.read().join(self.runs.read().select("run_id", STAMP), STAMP).select("run_id", *OBSERVATION_COLUMNS)

    def load(self, pages: DataFrame, clock_ms: int | None = None) -> int:
        """Load an archive of fetch runs; returns how many earlier batches lost rows to it."""
        requests = requests_from_metadata(parse_pages(pages)).checkpoint()
        stored = self.runs.read()
        fresh = loaded_runs(pages, requests).join(stored, "run_id", "left_anti")
        stamps = [int(name.split("=", 1)[1]) for name in self.observations.folders]
        first = max(clock_ms if clock_ms is not None else now_ms(), max(stamps, default=-1) + 1)
        fresh = in_load_order(fresh).withColumn(STAMP, F.col("position") + F.lit(first)).select(*LOADED_RUNS.fieldNames()).checkpoint()
        if fresh.isEmpty():
            return 0
        runs = in_load_order(stored.unionByName(fresh)).checkpoint()

        new = _with_replacement(normalize_records(ingest_records(pages, requests)), runs, "run_id").where("NOT replaced")
        new = new.drop(STAMP).join(fresh.select("run_id", STAMP), "run_id")
        touched = self._losing_rows(runs, fresh).checkpoint()
        old = self.observations.read().join(touched, STAMP, "left_semi")
        rows = new.select(*OBSERVATION_COLUMNS).unionByName(_with_replacement(old, runs, STAMP).where("NOT replaced").select(*OBSERVATION_COLUMNS))
        staged = self.observations.stage(rows.hint("rebalance", STAMP))

        # One number per batch that is rewritten or goes: metadata, as each is a change in the catalog.
        batches = self.spark.createDataFrame([(s,) for s in stamps], f"{STAMP} bigint")
        replaced = [r[0] for r in touched.unionByName(batches.join(stored, STAMP, "left_anti")).collect()]
        self.observations.publish(staged, replaced=replaced)
        self.runs.publish(self.runs.stage(runs))
        return touched.count()

    def _losing_rows(self, runs: DataFrame, fresh: DataFrame) -> DataFrame:
        """Stamps of stored batches of which the new runs replace rows."""
        # Only days that a new complete run covers can lose rows, so the scan skips all other dates.
        days = fresh.where("complete AND first_day <= last_day").select(F.unix_date("first_day").alias("low"), F.unix_date("last_day").alias("high"))
        low, high = days.agg(F.min("low"), F.max("high")).first()
        if low is None:
            return self.observations.read().select(STAMP).limit(0)
        covered = F.col("date").between(low * MS_PER_DAY, (high + 1) * MS_PER_DAY - 1)
        rows = self.observations.read().where(covered).select(STAMP, "date")
        return _with_replacement(rows, runs, STAMP).where("replaced").select(STAMP).distinct()
