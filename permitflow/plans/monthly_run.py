"""All loads of the programme for a new month in one run, with a log of what each changed.

The two registers are brought forward in their mirrors, then the applications in both facts, the current state and the
cube.  Every load finds its marks in its own target, so a run that stopped is simply started again: loads that had
finished change nothing more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from permitflow.operators.quality import count_changes
from permitflow.plans import arms_mirror, current_state, driving_mirror, history_fact, vehicle_fact
from permitflow.plans.cube import CUBE_DDL, fact_cube_from
from permitflow.sources.counted import CountedTable
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.snapshots import SnapshotTable
from permitflow.sources.tables import SCHEMAS, SourceTables

CUBE_KEY = ["system", "ym", "district", "gender", "service", "payment"]
LOG_DDL = "job string, rows_before bigint, inserted bigint, updated bigint, removed bigint, rows_after bigint"


class MonthlyRun:
    """One run over the targets in ``folder``.

    The log is saved beside them as ``log/run=<id>``, one row per load as soon as it has finished."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/log/run={uuid.uuid4().hex}"

    def load_registers(self, registers: SourceTables) -> None:
        """Bring the arms and driving mirrors forward; their first run takes over the mirrors found in ``registers``."""
        arms = self._counted("arms", SCHEMAS["arms_licences"], ["id"], registers.arms_mirror)
        driving = self._counted("driving", SCHEMAS["driving_mirror"], ["id"], registers.driving_mirror)
        self._log("arms_mirror_incremental", arms, lambda: arms_mirror.mirror_sync(registers.arms_licences, arms))
        self._log("driving_append_sync", driving, lambda: driving_mirror.append_sync(registers.driving_licences, driving))

    def load_applications(self, root: str, as_of: dt.date | str) -> None:
        """Load both facts, the current state and the cube from the application tables in ``root``."""
        t = SourceTables(self.spark, root)
        history = self._counted("history_fact", history_fact.FACT_DDL, history_fact.KEYS)
        self._log("history_sync_second_run", history, lambda: history_fact.history_sync(t, history, as_of))

        vehicles = KeyRangeTable(self.spark, f"{self.folder}/vehicle_fact", "application_id", vehicle_fact.FACT_DDL)
        appended = vehicle_fact.vehicle_append(t, vehicles, as_of)["audit"].first()
        self._save_log("vehicle_fact_second_append", appended["before"], appended["loaded"], 0, 0, appended["after"])

        state = self._counted("current_state", history_fact.FACT_DDL, [current_state.KEY])
        self._log("current_state_incremental_run", state, lambda: current_state.current_state_sync(
            self.spark, root, state, f"{self.folder}/current_state_mark", f"{self.folder}/rejects", as_of=as_of))

        # Built anew: an application may leave any cell, and which one it was in is not stored.
        cube = SnapshotTable(self.spark, f"{self.folder}/cube", CUBE_DDL)
        old = cube.read_or_empty()
        new = cube.write(fact_cube_from(t))
        self._save_log("fact_cube_monthly_refresh", old.count(), *count_changes(old, new, CUBE_KEY).first(), new.count())

    def log(self) -> DataFrame:
        """``job, rows_before, inserted, updated, removed, rows_after`` of the loads finished by this run."""
        return self.spark.read.schema(LOG_DDL).parquet(self.log_path)

    def _counted(self, name: str, schema: str, row_key: list[str], initial: DataFrame | None = None) -> CountedTable:
        return CountedTable(self.spark, f"{self.folder}/{name}", row_key[0], schema, initial=initial, row_key=row_key)

    def _log(self, job: str, target: CountedTable, load) -> None:
        before = target.read_or_empty().count()
        load()
        self._save_log(job, before, *target.changes.values(), target.read_or_empty().count())

    def _save_log(self, *row) -> None:
        self.spark.createDataFrame([row], LOG_DDL).coalesce(1).write.mode("append").parquet(self.log_path)
