"""The daily pipeline entry point: ingest, transform and load, each reading the previous stage's stored output."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverstar.functions.dates import TIMESTAMP_FORMAT, utc_now
from coverstar.paths import SharedPath
from coverstar.plans.daily.ingest import ingest
from coverstar.plans.daily.journal import RunJournal
from coverstar.plans.daily.load import load
from coverstar.plans.daily.transform import transform
from coverstar.plans.reports.regions import region_report
from coverstar.plans.warehouse.star import FACTS, REGIONS, register_star
from coverstar.scratch import output_folder
from coverstar.sources.discovery import open_source
from coverstar.sources.extracts import ExtractSource
from coverstar.sources.processed_folder import ProcessedFolder
from coverstar.sources.raw_folder import RawFolder
from coverstar.sources.store import TableStore


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run identified by its run time. Re-executing it resumes the run, skipping finished stages."""

    run_time: datetime
    source: ExtractSource
    raw: RawFolder
    processed: ProcessedFolder
    warehouse: TableStore
    journal: RunJournal

    @classmethod
    def in_folder(
        cls,
        lake_dir: SharedPath,
        source: ExtractSource,
        run_time: datetime,
        retry_delay_seconds: float = 0,
    ) -> DailyRun:
        """Create a run that uses the raw, processed, warehouse and runs directories under `lake_dir`."""
        return cls(
            run_time,
            source,
            RawFolder(lake_dir.spark, lake_dir / "raw"),
            ProcessedFolder(lake_dir.spark, lake_dir / "processed"),
            TableStore(lake_dir.spark, lake_dir / "warehouse"),
            RunJournal(
                lake_dir / "runs" / run_time.strftime(TIMESTAMP_FORMAT),
                retry_delay_seconds,
            ),
        )

    def execute(self) -> None:
        """Run the stages in order. A stage that fails permanently raises, and later stages do not start."""
        self.journal.run("ingest", lambda: ingest(self.source, self.raw))
        self.journal.run(
            "transform", lambda: transform(self.raw, self.processed, self.run_time)
        )
        self.journal.run(
            "load",
            lambda: load(
                self.processed.read_batch(self.run_time), self.warehouse, self.run_time
            ),
        )

    def report(self) -> DataFrame:
        """Return average charges by region from the current warehouse snapshot."""
        snapshot = self.warehouse.snapshot()
        return region_report(snapshot.read(FACTS), snapshot.read(REGIONS))


def daily_run(
    spark: SparkSession,
    source: str,
    lake_dir: str | None = None,
    run_time: datetime | None = None,
    retry_delay_seconds: float = 0.0,
    database: str | None = None,
) -> DataFrame:
    """Run ingest, transform and load in order to refresh the warehouse from the latest extract.

    The layers are stored in the raw, processed and warehouse directories under `lake_dir`. A failed stage
    is retried twice. Rerunning with the same `run_time` resumes the run; without one, each call starts a
    new run. If `database` is given, the warehouse tables are registered there in the Spark catalog. Returns
    the report of average charges and policies per region, with the most expensive region first.
    """
    extracts = open_source(spark, source)
    run_time = run_time or utc_now()
    run = DailyRun.in_folder(
        output_folder(spark, lake_dir, "lake"), extracts, run_time, retry_delay_seconds
    )
    if database:
        register_star(run.warehouse, database)
    run.execute()
    return run.report()
