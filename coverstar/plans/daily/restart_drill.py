"""A crash recovery drill: interrupt a daily run mid-load, resume it and summarize the result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import CoverstarError
from coverstar.functions.dates import utc_now
from coverstar.functions.numbers import total
from coverstar.operators.combine import union_by_name
from coverstar.plans.daily.run import DailyRun
from coverstar.plans.warehouse.star import FACTS
from coverstar.scratch import output_folder
from coverstar.sources.discovery import open_source
from coverstar.sources.store import Release, TableStore


class _SimulatedCrash(BaseException):
    """Simulates a process crash. The pipeline does not catch it, so no retries or cleanup run."""


class _CrashingRelease(Release):
    def append(self, name: str, rows: DataFrame, label: str | None = None) -> DataFrame:
        if name == FACTS:
            raise _SimulatedCrash
        return super().append(name, rows, label)


class _CrashingWarehouse(TableStore):
    def begin(self) -> Release:
        return _CrashingRelease(self.path, self.last_release())


def simulate_crash_before_facts(run: DailyRun) -> None:
    """Execute `run` and abort it once the load stage has written the dimensions."""
    try:
        replace(
            run, warehouse=_CrashingWarehouse(run.warehouse.spark, run.warehouse.path)
        ).execute()
    except _SimulatedCrash:
        return
    raise CoverstarError("the run was finished before the drill began")


def summarize_stages(run: DailyRun) -> DataFrame:
    """Return the attempt count, output row count and total charges for each stage of a finished run."""
    aggregates = (
        F.count("*").alias("rows_out"),
        F.sum("charges").alias("total_charges"),
    )
    totals_by_stage = {
        "ingest": run.raw.receipts().agg(total("line_count").alias("rows_out")),
        "transform": run.processed.read_batch(run.run_time).agg(*aggregates),
        "load": run.warehouse.read(FACTS).agg(*aggregates),
    }
    return union_by_name(
        totals.select(
            F.lit(stage).alias("stage"),
            F.lit(run.journal.attempts(stage)).alias("attempts"),
            "*",
        )
        for stage, totals in totals_by_stage.items()
    )


def daily_run_restart(spark: SparkSession, source: str) -> DataFrame:
    """Test recovery of a daily run that crashes between writing its dimensions and its facts.

    The drill runs in an isolated directory. Returns one row per stage, with its attempt count and
    final output totals. Only the load stage should have two attempts.
    """
    lake_dir = output_folder(spark, None, "drill")
    extracts = open_source(spark, source)
    run_time = utc_now()
    simulate_crash_before_facts(DailyRun.in_folder(lake_dir, extracts, run_time))
    resumed_run = DailyRun.in_folder(lake_dir, extracts, run_time)
    resumed_run.execute()
    return summarize_stages(resumed_run)
