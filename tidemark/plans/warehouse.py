"""The churn warehouse: stored state and restartable incremental runs.

Layout under one root folder (any Hadoop path shared by the cluster):

* ``staging``, ``quarantine``, ``dim_location``, ``dim_service``, ``fact_churn``:
  append-only Parquet tables partitioned by ``batch_id``. A load overwrites only the
  partitions of its own batches, so repeating a load replaces its rows instead of
  adding them again.
* ``dim_customer/v=<run>``: the current customer versions after a run, and those that the
  run closed. The table is every run's closed versions with the newest current ones, so
  closed history is never written again.
* ``control_table/v=<run>_<step>``: whole versions of this small table; the newest
  complete one is current.
* ``_runs/<run>``: the landed row count of each new batch, the batches that each table
  has to load, and a marker once the run is complete or has ended early as asked.
* ``_generations/<name>``: names the folder that a refresh or an undone load built. The
  newest one is current; those before it stay readable. After a refresh it holds all of the
  tables above. After an undone load its ``_below`` file names the folder before it and the
  batch to leave out: the other rows are read from there in place. After a compaction its
  ``_packed`` file lists the merged files, some of which may lie in older folders.

Tables loaded before the warehouse existed are read in place as the base state.

A run loads an ordered list of batches. Steps go in order: staging, location,
service, customer, fact; each writes its table and then its watermark, as a new
control version. The control version of a step marks it done, so a run stopped after
any write resumes at the first step without its watermark, and a completed batch is
never loaded again. Resuming while rows are still to be staged needs the same landed
rows: the run stops with an error if some are missing. A run that ended early, after
staging for example, hands the batches its later tables lack to the next run.

Rows that the watermarks passed over load as a run of their own, named after the last batch
(``<batch>_late001``), which moves no watermark and changes no current customer version.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal, stamp_batch
from tidemark.functions.conform import landed_stamp, to_int_or_null
from tidemark.operators.dimensions import member_key_lookup, new_members
from tidemark.operators.facts import fact_rows, keyed_facts
from tidemark.operators.keys import max_key
from tidemark.operators.repeats import possible_matches
from tidemark.operators.scd2 import closed_column, reopened_versions, scd2_load
from tidemark.operators.units import select_newer, unit_maxima, watermarks_before
from tidemark.operators.watermark import upsert_watermark, watermark_of
from tidemark.functions.conform import conform
from tidemark.plans.staging import emptied_rows, missing_rows, newer_rows, quarantined, valid_rows
from tidemark.session import MAX_OPEN_FILES, open_files
from tidemark.sources.tables import spread

BASE_BATCH = "00000000000000"
UNIT = S.BATCH_ID
CLOSED = closed_column(UNIT)

APPENDED_SCHEMAS = {
    "staging": S.ddl(S.STAGING_SCHEMA),
    "quarantine": "customerid string, record_modified string, invalid_columns array<string>",
    "dim_location": S.LOCATION_SCHEMA,
    "dim_service": S.SERVICE_SCHEMA,
    "fact_churn": S.FACT_SCHEMA,
}
APPENDED_COLUMNS = {
    "staging": S.STAGING_COLUMNS,
    "quarantine": ["customerid", "record_modified", "invalid_columns"],
    "dim_location": ["location_key", *S.LOCATION_COLUMNS],
    "dim_service": ["service_key", *S.SERVICE_COLUMNS],
    "fact_churn": S.FACT_COLUMNS,
}
PREJOINED_COLUMNS = ["customerid", "churn_label", "churn_value", "churn_score", "cltv",
                     "churn_reason", "customer_key", "location_key", "service_key"]
PREJOINED_EXTRA = ["churn_key", S.STAMP, *S.BILLING_COLUMNS]
VERSION_COLUMNS = [*S.CUSTOMER_ATTRIBUTES, "effectivedate", "enddate"]
CUSTOMER_STORED = S.CUSTOMER_SCHEMA + f", {UNIT} string, {CLOSED} string"

# (table, control name, data step number); the watermark step is the next number.
STEPS = [
    ("staging", S.STAGING_TARGET, 1),
    ("dim_location", S.LOCATION_TARGET, 3),
    ("dim_service", S.SERVICE_TARGET, 5),
    ("dim_customer", S.CUSTOMER_TARGET, 7),
    ("fact_churn", S.FACT_TARGET, 9),
]
STEP_OF = {table: step for table, _, step in STEPS}

# Each task that writes a load should hold this many rows of each batch on average.
MIN_FILE_ROWS = 5_000

# Loads beside the watermarks, by the name of the marker in their run folder.
LATE, INVALID = "late", "invalid"


@dataclass
class RunReport:
    """What one run did: its batches, and rows it had to report."""
    run_id: str | None
    batch_ids: list[str] = field(default_factory=list)
    skipped: bool = False
    steps_done: list[str] = field(default_factory=list)
    null_customer_rows: int = 0
    unresolved_fact_rows: int = 0
    late_batches: list[str] = field(default_factory=list)   # never loaded, but older than loaded ones
    seconds: dict[str, float] = field(default_factory=dict)


def _row_counts(landing: DataFrame) -> dict[str, int]:
    """Landed rows per batch (one aggregated row per batch)."""
    return {r[UNIT]: r["count"] for r in landing.groupBy(UNIT).count().collect()}


def _writing_tasks(rows: int, batches: int) -> int:
    """How many tasks can write rows of so many batches without leaving small files."""
    return rows // max(MIN_FILE_ROWS * batches, 1)


def _position(table: str) -> int:
    return [name for name, *_ in STEPS].index(table)


class Warehouse:
    """Stored warehouse state under ``root``, over optional base tables read in place."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.home = self.root = root.rstrip("/")
        self.base = self._given = base or {}
        self._below: Warehouse | None = None        # older tables read in place, all but
        self._undone = ""                           # this batch
        self._packed: dict = {}                     # what a compaction left, if this is its folder
        self._backlog: list[str] | None = None      # batches that load as one, if any
        self._beside = ""                           # LATE or INVALID if the run loads such rows
        self._of_version: list[str] = []            # customer columns that prejoined rows also get
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        if generations := self._children(f"{self.home}/_generations"):
            self._switch_to(generations[-1])

    def _switch_to(self, generation: str) -> None:
        """Make a generation current; "." is the home folder."""
        self._below, self._undone, self._packed = None, "", {}
        if generation == ".":
            self.root, self.base = self.home, self._given
            return
        self.root, self.base = f"{self.home}/{generation}", {}
        if self._exists(self._p("_below")):
            older, self._undone = self._read_text(self._p("_below")).split()
            below = copy.copy(self)
            below._switch_to(older)
            self._below = below
        elif self._exists(self._p("_packed")):
            self._packed = json.loads(self._read_text(self._p("_packed")))
            self.base = self._given if self._packed["over_base"] else {}

    def _new_generation(self) -> str:
        return f"g{len(self._children(f'{self.home}/_generations')) + 1:06d}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ files
    def _p(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)))

    def list_folder(self, path: str) -> list[str]:
        """Names directly under a folder (empty if it does not exist)."""
        return self._children(path)

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark._jvm.java.io.BufferedReader(
            self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _versions(self, table: str) -> list[str]:
        """Complete versions of a snapshot table, oldest first."""
        folder = self._p(table)
        return [name[2:] for name in self._children(folder)
                if name.startswith("v=") and self._exists(f"{folder}/{name}/_SUCCESS")]

    # ----------------------------------------------------------------- tables
    def _base(self, name: str, schema: str) -> DataFrame:
        if name in self.base:
            df = self.base[name]
        else:
            df = self.spark.createDataFrame([], schema)
        return df

    def appended(self, name: str, exclude: list[str] | None = None,
                 only: list[str] | None = None) -> DataFrame:
        """An append-only table with its ``batch_id``; base rows carry the base batch id."""
        df = self._all_appended(name)
        if name == "quarantine" and (released := self._releases()):
            # A release takes out all rows up to its batch but those without a usable stamp.
            usable = F.coalesce(landed_stamp() > ntz_literal(S.WATERMARK_FLOOR), F.lit(False))
            df = df.where((F.col(UNIT) > max(released)) | ~usable)
        if exclude:
            df = df.where(~F.col(UNIT).isin(exclude))
        if only is not None:
            df = df.where(F.col(UNIT).isin(only))
        return df

    def _all_appended(self, name: str) -> DataFrame:
        schema = APPENDED_SCHEMAS[name]
        if self._below:
            df = self._below._all_appended(name).where(F.col(UNIT) != self._undone)
        else:
            df = self._base(name, schema).select(*APPENDED_COLUMNS[name]).withColumn(UNIT, F.lit(BASE_BATCH))
        for folders in (self._packs(name), [self._p(name)] if self._exists(self._p(name)) else []):
            if folders:
                df = df.unionByName(self._read_appended(name, folders))
        return df

    def _read_appended(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{APPENDED_SCHEMAS[name]}, {UNIT} string").parquet(*folders)

    def _packs(self, name: str) -> list[str]:
        """Folders of merged files that this generation reads, oldest first."""
        return [f"{self.home}/{folder}" for folder in self._packed.get("packs", {}).get(name, [])]

    def control(self, before: str | None = None) -> DataFrame:
        """The newest control version (or the newest one older than ``before``)."""
        versions = [v for v in self._versions("control_table") if before is None or v < before]
        if versions:
            return self.spark.read.schema(S.CONTROL_SCHEMA).parquet(self._p("control_table", f"v={versions[-1]}"))
        return self._base("control_table", S.CONTROL_SCHEMA).select("table_name", "last_load_timestamp")

    def customers(self, before: str | None = None) -> DataFrame:
        """The customer dimension after the last run, with the batches that opened and closed rows."""
        base = (self._base("dim_customer", S.CUSTOMER_SCHEMA).select(*S.CUSTOMER_COLUMNS)
                    .withColumn(UNIT, F.lit(None).cast("string"))
                    .withColumn(CLOSED, F.lit(None).cast("string")))
        if self._below:
            of_undone = (F.col(UNIT) == self._undone) | (F.col(CLOSED) == self._undone)
            base = self._below.customers().where(~F.coalesce(of_undone, F.lit(False)))
        versions = [v for v in self._versions("dim_customer") if before is None or v < before]
        if not versions:
            return base
        stored = self.spark.read.schema(f"{CUSTOMER_STORED}, v string").parquet(self._p("dim_customer"))
        newest = F.col("v") == versions[-1]
        return (base.where(~F.coalesce("iscurrent", F.lit(False)))
                    .unionByName(stored.where(F.col("v").isin(versions) & (newest | ~F.col("iscurrent"))).drop("v")))

    def table(self, name: str) -> DataFrame:
        """A warehouse table with its public columns."""
        if name == "control_table":
            return self.control()
        if name == "dim_customer":
            return self.customers().select(*S.CUSTOMER_COLUMNS)
        return self.appended(name).select(*APPENDED_COLUMNS[name])

    def _write_appended(self, name: str, df: DataFrame) -> None:
        with open_files(self.spark):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(UNIT).parquet(self._p(name)))

    def _by_batch(self, df: DataFrame, rows: int, units: list[str]) -> DataFrame:
        """Lay out a load of about ``rows`` rows for writing, in few files for each batch.

        The rows of each batch are gathered first unless there are many. With many rows each
        task has enough of a batch for a file of its own, and gathering would move the whole
        load once more for nothing.
        """
        tasks = _writing_tasks(rows, len(units))
        if tasks < self.spark.sparkContext.defaultParallelism or len(units) > MAX_OPEN_FILES:
            return df.hint("rebalance", UNIT)
        return df.coalesce(max(tasks, 1))

    def _write_control(self, control: DataFrame, version: str) -> None:
        control.select("table_name", "last_load_timestamp").coalesce(1).write.mode("overwrite") \
            .parquet(self._p("control_table", f"v={version}"))

    def record_watermark(self, target: str, value: dt.datetime, version: str) -> None:
        """Store one target's watermark as a new control version."""
        self._write_control(upsert_watermark(self.control(), target, value), version)

    # ------------------------------------------------------------------- runs
    def _marked(self, run: str, marker: str) -> bool:
        return self._exists(self._p("_runs", run, marker))

    def _step_done(self, run: str, step: int) -> bool:
        return self._exists(self._p("control_table", f"v={run}_{step + 1:02d}", "_SUCCESS"))

    def _new_batches(self, run: str) -> dict[str, int]:
        """The batches a run took in, with their landed row counts."""
        lines = self._read_text(self._p("_runs", run, "batches")).split()
        return {b: int(n) for b, n in (line.split(":") for line in lines)}

    def _table_batches(self, run: str, table: str) -> list[str]:
        """The batches that a run loads into one table."""
        return self._read_text(self._p("_runs", run, f"{table}.batches")).split()

    def completed_batches(self) -> list[str]:
        """Batches taken in by runs that are complete or ended as asked, ascending."""
        runs = self._children(self._p("_runs"))
        below = set(self._packed.get("batches", []))
        if self._below:
            below = set(self._below.completed_batches()) - {self._undone}
        return sorted(below | {b for run in runs if self._marked(run, "_COMPLETE") or self._marked(run, "_ENDED_EARLY")
                               for b in {*self._new_batches(run), *self._merged_batches(run)}})

    def _loads(self) -> dict[str, tuple[Warehouse, str]]:
        """Every load that can be undone, oldest first, with the folder and run that hold it."""
        found = {b: load for b, load in self._below._loads().items() if b != self._undone} if self._below else {}
        for run in self._children(self._p("_runs")):
            if self._marked(run, "_COMPLETE") or self._marked(run, "_ENDED_EARLY"):
                found |= {b: (self, run) for b in self._table_batches(run, "staging")}
        return dict(sorted(found.items()))

    def _load_ids(self) -> set[str]:
        """Ids of all loads the tables hold, those that can no longer be undone included."""
        older = self._below._load_ids() - {self._undone} if self._below else set(self._packed.get("loads", []))
        return older | set(self._loads())

    def _releases(self) -> set[str]:
        """Complete loads of quarantined rows."""
        older = self._below._releases() - {self._undone} if self._below else set(self._packed.get("releases", []))
        return older | {run for run in self._children(self._p("_runs"))
                        if self._marked(run, INVALID) and self._marked(run, "_COMPLETE")}

    def _kind(self, run: str) -> str:
        """LATE or INVALID for a load beside the watermarks, else empty."""
        return next((kind for kind in (LATE, INVALID) if self._marked(run, kind)), "")

    def _oldest(self) -> Warehouse:
        """The folder at the end of the chain that undone loads leave."""
        return self._below._oldest() if self._below else self

    def _merged_batches(self, run: str) -> list[str]:
        """The landed batches that a refresh loaded as one."""
        return self._read_text(self._p("_runs", run, "merged")).split() if self._marked(run, "merged") else []

    def _unfinished_run(self) -> str | None:
        """The latest run if some of its tables are still to be loaded."""
        runs = [r for r in self._children(self._p("_runs")) if self._marked(r, "batches")]
        return runs[-1] if runs and not self._marked(runs[-1], "_COMPLETE") else None

    def last_completed_batch(self) -> str:
        done = self.completed_batches()
        return done[-1] if done else BASE_BATCH

    def key_start(self, name: str, key: str, units: list[str]) -> int:
        """Greatest key before this run: recorded by the last completed run, else scanned.

        Each run records its table's new maximum; later runs read that one value instead
        of scanning a table that grows with every load.
        """
        for run in reversed(self._children(self._p("_runs"))):
            if run in units or not self._step_done(run, STEP_OF[name]):
                continue
            marker = self._p("_runs", run, f"{name}.max_key")
            if self._exists(marker):
                return int(self._read_text(marker).strip())
        return max_key(self.appended(name, exclude=units), key)

    def _record_key(self, run_id: str, name: str, key: str, units: list[str], start: int) -> None:
        top = self.appended(name, only=units).agg(F.max(key)).first()[0]
        self._write_text(self._p("_runs", run_id, f"{name}.max_key"), str(top if top is not None else start))

    def _start_run(self, counts: dict[str, int], before: str | None) -> str:
        """Record a run over new batches and those that tables still lack from ``before``."""
        run = max(counts)
        for table, _, step in STEPS:
            left = [] if before is None or self._step_done(before, step) else self._table_batches(before, table)
            self._write_text(self._p("_runs", run, f"{table}.batches"), "\n".join(sorted({*left, *counts})))
        self._write_text(self._p("_runs", run, "batches"), "\n".join(f"{b}:{n}" for b, n in sorted(counts.items())))
        return run

    def _require_rows(self, run: str, landing: DataFrame) -> None:
        """Refuse to resume staging with fewer rows than the run began with."""
        expected = self._new_batches(run)
        given = _row_counts(landing.where(F.col(UNIT).isin(list(expected))))
        short = [b for b, n in expected.items() if given.get(b, 0) < n]
        if short:
            raise ValueError(f"run {run} is unfinished; the given rows lack some of its batches: {', '.join(short)}")

    def run(self, landing: DataFrame, batch_ids: list[str] | None = None,
            run_date: dt.date | None = None, until: str = "fact_churn",
            stop_after: int | None = None, as_one_batch: str | None = None,
            prejoined: bool = False) -> RunReport:
        """Load landed batches in ascending order as one restartable run.

        ``landing`` holds landed text rows with ``batch_id``. An unfinished run is resumed
        first, then new batches are loaded; those of completed runs are skipped. Batches
        that were never loaded but are older than loaded ones cannot be loaded in order
        and are reported as ``late_batches``. The run
        date of each batch is ``run_date`` if given, else the date in its batch id.
        ``as_one_batch`` loads all given rows as the single batch of that id (invalid
        rows keep their landed batch id in the quarantine). ``until`` ends the run
        after that table's step, and the next run takes its batches on from there;
        ``stop_after`` stops after that many writes, as a
        crash would. ``prejoined`` also writes ``staging_fact_churn``: each fact with
        its customer id.
        """
        self._landed = landing
        self._one_batch = as_one_batch is not None
        if as_one_batch is not None:
            landing = landing.withColumn(UNIT, F.lit(as_one_batch))
            batch_ids = [as_one_batch]
        self._prejoined = prejoined
        report = RunReport(run_id=None)
        latest = self._unfinished_run()
        if latest and not self._marked(latest, "_ENDED_EARLY"):
            if not self._step_done(latest, STEP_OF["staging"]):
                if kind := self._kind(latest):
                    raise ValueError(f"load {latest} of {kind} rows is unfinished; repeat the call that began it")
                self._require_rows(latest, landing)
            stop_after = self._carry(latest, landing, run_date, until, stop_after, report)
            if stop_after == 0:
                return report
            latest = None if self._marked(latest, "_COMPLETE") else latest

        done = self.completed_batches()
        counts = _row_counts(self.not_loaded(landing if batch_ids is None else landing.where(F.col(UNIT).isin(batch_ids))))
        counts = {b: counts.get(b, 0) for b in batch_ids or counts}
        last = done[-1] if done else BASE_BATCH
        report.late_batches = sorted(set(counts) - set(done) - {b for b in counts if b > last})
        counts = {b: n for b, n in counts.items() if b > last}
        if counts:
            latest = self._start_run(counts, latest)
        behind = latest and any(not self._step_done(latest, step) for _, _, step in STEPS[:_position(until) + 1])
        if behind:
            self._carry(latest, landing, run_date, until, stop_after, report)
        report.skipped = report.run_id is None
        return report

    def not_loaded(self, landing: DataFrame) -> DataFrame:
        """The landed rows of batches that were never loaded.

        Batches are told apart by folder, so those of landed files are not read otherwise.
        """
        done = self.completed_batches()
        return landing.where(~F.col(UNIT).isin(done)) if done else landing

    def backfill(self, landing: DataFrame, run_date: dt.date | None = None,
                 stop_after: int | None = None) -> RunReport:
        """Load the valid landed rows that staging lacks, beside the watermarks.

        These are late rows, whose stamps were not newer than the watermark when their batch
        loaded. They are staged once each, their missing locations and services are added,
        and those with a customer become facts. A late row is older than what is known of its
        customer, so it opens a version only for customers without a current one, dated
        ``run_date`` (by default the date of the last batch). No watermark moves. The rows
        are kept under the id in the report; a second call finds none.

        Landed batches that were never loaded are left to :meth:`run`. An unfinished
        backfill goes on where it stopped, with the same landed rows.
        """
        return self._load_beside(LATE, landing, run_date, stop_after)

    def release_quarantined(self, landing: DataFrame, run_date: dt.date | None = None,
                            stop_after: int | None = None) -> RunReport:
        """Load the landed rows that quarantine holds, their unreadable values emptied.

        Rows need a usable stamp; the others stay in quarantine. As in :meth:`backfill`, rows
        that staging already has are left out, missing members are added, rows with a customer
        become facts, no watermark moves and a second call finds none. A customer's version
        changes only if there is no current one, or if the customer's latest released row is
        newer than everything that the current one can rest on: the customer's staged rows,
        and the loads from before the warehouse.

        ``landing`` must hold every row still in quarantine, else nothing is loaded.
        """
        released = max(self._releases(), default="")
        landing = landing.where(F.col(UNIT) > released)      # older batches hold nothing more to load
        if not self._unfinished_run():
            loaded = landing.where(F.col(UNIT).isin(self.completed_batches()))
            offered = emptied_rows(conform(spread(loaded))).count()
            held = self.appended("quarantine").where(F.col(UNIT) > released).count()
            if offered < held:
                raise ValueError(f"the given rows hold {offered} of {held} quarantined rows")
        return self._load_beside(INVALID, landing, run_date, stop_after)

    def _load_beside(self, kind: str, landing: DataFrame, run_date: dt.date | None,
                     stop_after: int | None) -> RunReport:
        """Load landed rows that staging lacks as a run of their own, or go on with that run."""
        run = self._unfinished_run()
        if run and self._kind(run) != kind:
            raise ValueError(f"run {run} is unfinished; finish it before loading {kind} rows")
        if not run:
            last = self.last_completed_batch()
            run = f"{last}_late{sum(b.startswith(f'{last}_late') for b in self._load_ids()) + 1:03d}"
            self._write_text(self._p("_runs", run, kind), "")
            for table, *_ in STEPS:
                self._write_text(self._p("_runs", run, f"{table}.batches"), run)
            self._write_text(self._p("_runs", run, "batches"), "")
        report = RunReport(run_id=run)
        self._one_batch = self._prejoined = False
        loaded = landing.where(F.col(UNIT).isin(self.completed_batches()))
        self._carry(run, loaded, run_date, STEPS[-1][0], stop_after, report)
        return report

    def undo_last_load(self) -> str:
        """Take the last loaded batch, or the last backfill, back out; returns its id.

        Every table is then as it was before that batch: rows and members it added are gone,
        customer versions it closed are current again with their old end date, and the
        watermarks are the old ones, except the extract cursor, as the batch stays landed. It
        can be loaded again. Nothing is deleted or copied but the current customer versions:
        one marker file switches to a folder that reads all other rows in place.
        """
        if unfinished := self._unfinished_run():
            raise ValueError(f"run {unfinished} is unfinished; finish it before undoing a load")
        loads = self._loads()
        if not loads:
            raise ValueError("no load to undo")
        batch, (owner, run) = list(loads.items())[-1]
        if owner._marked(run, "merged") or owner._marked(run, "as_one"):
            raise ValueError(f"{batch} was loaded as one with other batches")
        control = owner._control_before(batch, run)
        cursor = watermark_of(self.control(), S.EXTRACT_CURSOR)
        if cursor > watermark_of(control, S.EXTRACT_CURSOR):
            control = upsert_watermark(control, S.EXTRACT_CURSOR, cursor)
        current = reopened_versions(self.customers(), owner.customers(before=run), batch, UNIT)

        generation = self._new_generation()
        fresh = Warehouse(self.spark, f"{self.home}/{generation}")
        fresh._write_control(control, f"{BASE_BATCH}_00")
        current.write.partitionBy("iscurrent").parquet(fresh._p("dim_customer", f"v={BASE_BATCH}"))
        older = "." if self.root == self.home else self.root.rsplit("/", 1)[1]
        fresh._write_text(fresh._p("_below"), f"{older} {batch}")
        self._write_text(f"{self.home}/_generations/{generation}", "")
        self._switch_to(generation)
        return batch

    def compact(self) -> bool:
        """Merge the many small files that loads leave; returns whether there were any.

        Rows, keys and watermarks stay as they are, and the next load works as before. The
        old files stay in place and readable: one marker file switches to the merged ones
        once all are complete. Loads from before can no longer be undone, and tables written
        with ``prejoined`` stay behind in the old folder.

        Files merged earlier are merged again only with as much new data or more, at least
        half their size, so that a row is rewritten a few times in all and not at each call.
        Tables from before the warehouse are still read in place.
        """
        if unfinished := self._unfinished_run():
            raise ValueError(f"run {unfinished} is unfinished; finish it before merging files")
        if not self._below and not self._children(self._p("_runs")):
            return False
        generation = self._new_generation()
        fresh = Warehouse(self.spark, f"{self.home}/{generation}")
        packs = {name: self._merge_files(name, generation) for name in APPENDED_SCHEMAS}
        # Closed versions without a closing batch belong to the tables from before.
        versions = self.customers().where(F.col("iscurrent") | F.col(CLOSED).isNotNull())
        (versions.hint("rebalance", "iscurrent").write.partitionBy("iscurrent")
                 .parquet(fresh._p("dim_customer", f"v={BASE_BATCH}")))
        fresh._write_control(self.control(), f"{BASE_BATCH}_00")
        fresh._write_text(fresh._p("_packed"), json.dumps({
            "packs": packs, "over_base": bool(self._oldest().base), "batches": self.completed_batches(),
            "loads": sorted(self._load_ids()), "releases": sorted(self._releases())}))
        self._write_text(f"{self.home}/_generations/{generation}", "")
        self._switch_to(generation)
        return True

    def _merge_files(self, name: str, generation: str) -> list[str]:
        """Merge an append-only table's loose files; returns the folders that then hold it."""
        kept = list(self._packed.get("packs", {}).get(name, []))
        if self._below:
            merged = self._all_appended(name).where(F.col(UNIT) != BASE_BATCH)
        elif self._exists(self._p(name)):
            merged, size = self._read_appended(name, [self._p(name)]), self._bytes(self._p(name))
            while kept and self._bytes(f"{self.home}/{kept[-1]}") <= 2 * size:
                older = f"{self.home}/{kept.pop()}"
                merged, size = merged.unionByName(self._read_appended(name, [older])), size + self._bytes(older)
        else:
            return kept
        # Sorted by batch, so that reading some batches skips most row groups. Many rows are
        # copied file by file instead: each file holds one batch, so most pages still do too.
        folder, files = f"{generation}/merged/{name}", len(merged.inputFiles())
        tasks = _writing_tasks(merged.count(), len(self._load_ids()))
        if min(tasks, files) < self.spark.sparkContext.defaultParallelism:
            merged = merged.hint("rebalance", UNIT).sortWithinPartitions(UNIT)
        else:
            merged = merged.coalesce(min(tasks, files))
        merged.write.parquet(f"{self.home}/{folder}")
        return [*kept, folder]

    def _bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._Path(folder)).getLength()

    def data_files(self, name: str) -> int:
        """How many files hold the rows of a table (no column is read for this)."""
        rows = self.customers() if name == "dim_customer" else self.appended(name)
        return rows.select(F.input_file_name().alias("file")).where("file != ''").distinct().count()

    def _control_before(self, batch: str, run: str) -> DataFrame:
        """The control table as it was before one batch of a run."""
        control = self.control(before=f"{run}_01")
        earlier = {table: [b for b in self._table_batches(run, table) if b < batch] for table, *_ in STEPS}
        if any(earlier.values()):
            maxima = unit_maxima(self.appended("staging", only=sorted({b for units in earlier.values() for b in units})))
            for table, target, _ in STEPS:
                start = watermark_of(control, target)
                _, reached = watermarks_before(earlier[table], maxima, start)
                if reached != start:
                    control = upsert_watermark(control, target, reached)
        return control

    def load_staged(self, run_date: dt.date | None = None) -> RunReport:
        """Load the dimensions and the fact from all staged rows above their watermarks.

        The staged batches load as one: several changes of a customer give one new
        version, the latest state. Does nothing if no table is behind staging.
        """
        report = RunReport(run_id=None, skipped=True)
        latest = self._unfinished_run()
        if latest is None:
            return report
        if not self._step_done(latest, STEP_OF["staging"]):
            raise ValueError(f"run {latest} has not finished staging")
        self._prejoined, report.skipped = False, False
        self._carry(latest, None, run_date, STEPS[-1][0], None, report, as_one=True)
        return report

    def refresh(self, landing: DataFrame, run_date: dt.date | None = None, run_id: str | None = None,
                prejoined: bool = False, by_stamp: bool = False) -> RunReport:
        """Rebuild every table from landed rows, as one batch, then switch to the new tables.

        ``by_stamp`` takes the rows of each stamp date as one batch instead, whichever batch
        they landed in. Late rows then take their place in customer history, and each fact
        points to the version valid on its own date.

        Earlier contents and watermarks have no effect, except that the extract cursor is
        kept. The old tables stay current until all new ones are complete; one marker file
        then switches them together. Later runs go on after the greatest batch given.
        """
        batches = sorted(_row_counts(landing))
        run_id = run_id or max(batches, default=BASE_BATCH)
        folder, generation = f"{self.home}/_generations", self._new_generation()
        fresh = Warehouse(self.spark, f"{self.home}/{generation}")
        cursor = watermark_of(self.control(), S.EXTRACT_CURSOR)
        if cursor > S.WATERMARK_FLOOR:
            fresh.record_watermark(S.EXTRACT_CURSOR, cursor, f"{run_id}_00")
        if by_stamp:
            fresh._of_version = VERSION_COLUMNS if prejoined else []
            report = fresh.run(landing.withColumn(UNIT, F.coalesce(stamp_batch(landed_stamp()), UNIT)), prejoined=prejoined)
        else:
            report = fresh.run(landing, as_one_batch=run_id, run_date=run_date, prejoined=prejoined)
        fresh._write_text(fresh._p("_runs", report.run_id or run_id, "merged"), "\n".join(batches))
        self._write_text(f"{folder}/{generation}", "")
        self._switch_to(generation)
        return report

    def _carry(self, run_id: str, landing: DataFrame, run_date: dt.date | None, until: str,
               stop_after: int | None, report: RunReport, as_one: bool = False) -> int | None:
        """Take a run through its missing steps; returns the writes left before a stop.

        ``as_one`` loads the staged batches as the single batch ``run_id``.
        """
        self._beside = self._kind(run_id)
        if as_one and any(len(self._table_batches(run_id, table)) > 1 for table, *_ in STEPS):
            self._write_text(self._p("_runs", run_id, "as_one"), "")
        report.run_id = run_id
        report.batch_ids = sorted({*report.batch_ids, *self._table_batches(run_id, until)})
        runners = {"staging": self._load_staging, "dim_location": self._load_location,
                   "dim_service": self._load_service, "dim_customer": self._load_customer,
                   "fact_churn": self._load_fact}
        for table, target, step in STEPS[:_position(until) + 1]:
            if not self._step_done(run_id, step):
                started, units = time.time(), self._table_batches(run_id, table)
                self._backlog = units if as_one else None
                units = [run_id] if as_one else units
                new_wm = runners[table](landing, run_id, units, target, run_date, report)
                report.seconds[table] = round(time.time() - started, 3)
                if stop_after is not None and (stop_after := stop_after - 1) == 0:
                    return 0
                control = self.control()
                if new_wm is not None:
                    control = upsert_watermark(control, target, new_wm)
                self._write_control(control, f"{run_id}_{step + 1:02d}")
                if stop_after is not None and (stop_after := stop_after - 1) == 0:
                    return 0
            report.steps_done.append(table)
        marker = "_COMPLETE" if until == STEPS[-1][0] else "_ENDED_EARLY"
        self._write_text(self._p("_runs", run_id, marker), "")
        return stop_after

    # ------------------------------------------------------------------ steps
    def _run_staged(self, units: list[str]) -> DataFrame:
        return self.appended("staging", only=units)

    def _selected(self, target: str, units: list[str]) -> tuple[DataFrame, dt.datetime]:
        """Run rows a target consumes: staged rows above its watermark before each batch."""
        staged = self._run_staged(self._backlog or units)
        if self._beside:
            return staged, None
        if self._backlog:
            staged = staged.withColumn(UNIT, F.lit(units[0]))
        start = watermark_of(self.control(), target)
        before, after = watermarks_before(units, unit_maxima(staged), start)
        return select_newer(staged, before), (after if after != start else None)

    def prejoined_table(self, *more: str) -> DataFrame:
        """Facts with their customer id, as written by a run with ``prejoined=True``.

        ``more`` can name the fact's own key, and the stamp and billing columns of its staged row.
        After a refresh by stamp it can also name ``VERSION_COLUMNS``, those of the customer version.
        """
        return self.spark.read.parquet(self._p("staging_fact_churn")).select(*PREJOINED_COLUMNS, *more)

    def _stage_beside(self, landing, run_id):
        usable = valid_rows if self._beside == LATE else emptied_rows
        offered = usable(conform(spread(landing), keep_batch=False)).persist()
        try:
            missing = missing_rows(offered, self.appended("staging", exclude=[run_id]))
            self._write_appended("staging", missing.withColumn(UNIT, F.lit(run_id)))
        finally:
            offered.unpersist()

    def _load_staging(self, landing, run_id, units, target, run_date, report):
        if self._beside:
            return self._stage_beside(landing, run_id)
        rows = self._landed if self._one_batch else landing.where(F.col(UNIT).isin(units))
        wm = watermark_of(self.control(), target)
        conformed = conform(spread(rows), keep_stamp=True).persist()
        try:
            valid = valid_rows(conformed)
            if self._one_batch:
                valid = valid.withColumn(UNIT, F.lit(run_id))
            staged = newer_rows(valid.select(*S.STAGING_COLUMNS, UNIT), wm, units)
            self._write_appended("staging", self._by_batch(staged.select(*S.STAGING_COLUMNS, UNIT), conformed.count(), units))
            self._write_appended("quarantine", quarantined(conformed).hint("rebalance", UNIT))
        finally:
            conformed.unpersist()
        top = self._run_staged(units).agg(F.max(S.STAMP)).first()[0]
        return top if top is not None and top > wm else None

    def _of_customers(self, df: DataFrame, rows: DataFrame) -> DataFrame:
        """What a load of ``rows`` needs of a table: for the few rows of a load beside the
        watermarks only their customers, else everything."""
        return possible_matches(df, rows, ["customerid"]) if self._beside else df

    def _load_dimension(self, name, cols, key, run_id, units, target):
        selected, new_wm = self._selected(target, units)
        members = selected.select(*[to_int_or_null(F.col(c)).alias(c) if c == "zip_code" else F.col(c)
                                    for c in cols], UNIT)
        existing = self.appended(name, exclude=units)
        if "customerid" in cols:
            existing = self._of_customers(existing, members)
        start = self.key_start(name, key, units)
        added = new_members(members, existing, cols, key, start=start, units=units)
        self._write_appended(name, added.select(key, *cols, UNIT))
        self._record_key(run_id, name, key, units, start)
        return new_wm

    def _load_location(self, landing, run_id, units, target, run_date, report):
        return self._load_dimension("dim_location", S.LOCATION_COLUMNS, "location_key", run_id, units, target)

    def _load_service(self, landing, run_id, units, target, run_date, report):
        return self._load_dimension("dim_service", S.SERVICE_COLUMNS, "service_key", run_id, units, target)

    def _load_customer(self, landing, run_id, units, target, run_date, report):
        selected, new_wm = self._selected(target, units)
        report.null_customer_rows = selected.where(F.col("customerid").isNull()).count()
        before = self.customers(before=units[0])
        rows = selected.where(F.col("customerid").isNotNull())
        if self._beside:
            settled = self._of_customers(before.where("iscurrent").select("customerid"), rows)
            if self._beside == INVALID:
                settled = settled.join(self._with_news(rows, run_id), "customerid", "left_anti")
            rows = rows.join(settled, "customerid", "left_anti")
        current = before.where("iscurrent")
        after, _, changes = scd2_load(current, rows, run_date, UNIT, start=max_key(before, "customer_key"),
                                      known=self._of_customers(current, rows))
        try:
            (after.write.mode("overwrite").option("partitionOverwriteMode", "static")
                  .partitionBy("iscurrent").parquet(self._p("dim_customer", f"v={run_id}")))
        finally:
            changes.unpersist()
        return new_wm

    def _with_news(self, rows: DataFrame, run_id: str) -> DataFrame:
        """Customers whose latest row is newer than all that was known of them before the run."""
        before = watermark_of(self._oldest()._base("control_table", S.CONTROL_SCHEMA), S.STAGING_TARGET)
        latest = (rows.groupBy("customerid").agg(F.max(S.STAMP).alias("_latest"))
                      .where(F.col("_latest") > ntz_literal(before)))
        staged = self.appended("staging", exclude=[run_id]).where(F.col(S.STAMP) > ntz_literal(before))
        known = (self._of_customers(staged.select("customerid", S.STAMP), rows)
                     .groupBy("customerid").agg(F.max(S.STAMP).alias("_known")))
        return (latest.join(known, "customerid", "left")
                      .where(F.col("_known").isNull() | (F.col("_latest") > F.col("_known"))).select("customerid"))

    def fact_frame(self, run_id: str, units: list[str], target: str = S.FACT_TARGET) -> tuple[DataFrame, object]:
        """Fact rows of a run with keys resolved, before churn keys are assigned."""
        selected, new_wm = self._selected(target, units)
        rows = selected.where(F.col("customerid").isNotNull())
        loc = member_key_lookup(self.appended("dim_location", exclude=units),
                                self.appended("dim_location", only=units),
                                S.LOCATION_COLUMNS, "location_key")
        customers, services = [self._of_customers(df, rows) for df in (self.customers(), self.appended("dim_service"))]
        return fact_rows(rows, customers, loc, services, units, of_version=self._of_version), new_wm

    def _load_fact(self, landing, run_id, units, target, run_date, report):
        resolved, new_wm = self.fact_frame(run_id, units, target)
        start = self.key_start("fact_churn", "churn_key", units)
        facts = keyed_facts(self._by_batch(resolved, self._run_staged(self._backlog or units).count(), units), start,
                            more=self._of_version)
        if self._prejoined:
            # Keys differ each time they are made, so the fact is taken from the stored rows.
            facts = facts.select(*PREJOINED_COLUMNS, *PREJOINED_EXTRA, *self._of_version, UNIT)
            path = self._p("staging_fact_churn")
            self._write_appended("staging_fact_churn", facts)
            facts = self.spark.read.schema(facts.schema).parquet(path).where(F.col(UNIT).isin(units))
        self._write_appended("fact_churn", facts.select(*S.FACT_COLUMNS, UNIT))
        self._record_key(run_id, "fact_churn", "churn_key", units, start)
        stored = self.appended("fact_churn", only=units)
        report.unresolved_fact_rows = stored.where(
            F.col("customer_key").isNull() | F.col("location_key").isNull()
            | F.col("service_key").isNull()).count()
        return new_wm

