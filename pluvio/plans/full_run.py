"""One whole run: set up, ingest, refresh, maintain - stopping at the first failure."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators.incremental import DEFAULT_PIPELINE
from pluvio.plans.compaction import finish_swaps
from pluvio.plans.ingest import ingest_archive
from pluvio.plans.maintain import maintain
from pluvio.plans.refresh import current_stats, initialise, refresh
from pluvio.sources.tables import create_observation_table, read_observations


class RunFailed(RuntimeError):
    """A step failed; later steps did not run."""


@dataclass
class RunReport:
    observations: str
    steps: list[str]
    plan: DataFrame | None = None


def run_once(
    spark: SparkSession,
    root: str,
    pages: DataFrame,
    name: str = DEFAULT_PIPELINE,
    now: dt.datetime | None = None,
) -> tuple[DataFrame, RunReport]:
    """Create tables, ingest archived fetch runs, refresh statistics, maintain tables.

    Returns the published statistics and a report of the steps done. Any
    failure raises ``RunFailed`` naming the step; the steps after it do not
    run (an ingest that appends nothing stops the refresh and maintenance).
    """
    observations = f"{root.rstrip('/')}/observations"
    report = RunReport(observations, [])

    def set_up() -> None:
        create_observation_table(spark, observations)
        finish_swaps(spark, observations)
        initialise(spark, root, name=name)

    steps = [
        ("setup", set_up),
        ("ingest", lambda: ingest_archive(spark, pages, observations)),
        ("refresh", lambda: refresh(spark, root, read_observations(spark, observations), name)),
        ("maintain", lambda: maintain(spark, root, observations, name, now)),
    ]
    for step, action in steps:
        try:
            out = action()
        except Exception as exc:
            raise RunFailed(f"step {step!r} failed: {exc}") from exc
        report.steps.append(step)
        if step == "maintain":
            report.plan = out
    return current_stats(spark, root, name), report

