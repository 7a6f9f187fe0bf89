"""Versioned run storage: writers never disturb readers, and a run counts only once complete.

A store is a folder of runs. Each run writes its datasets into a fresh
folder of its own and then appends a small commit record; readers take the
newest committed run. A run that stops part-way leaves an uncommitted
folder that no reader ever sees, and the next run simply starts a new
folder, so a restart needs no cleanup and never mixes old and new files.
Everything goes through Spark readers and writers, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARK_SCHEMA = T.StructType([T.StructField("run_id", T.StringType())])

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary
    folder, which it then also uses for checkpoints.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fundlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_run_id() -> str:
    """Sortable by start time; the random suffix keeps concurrent runs apart."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


@dataclass
class Run:
    store: RunStore
    run_id: str
    written: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.store.root}/runs/{self.run_id}"

    def dataset_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
        """Writes one dataset of this run; the folder is new, so nothing is overwritten."""
        path = self.dataset_path(name)
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.written[name] = (path, fmt)
        return path

    def carry(self, name: str, path: str, fmt: str = "parquet") -> None:
        """Lists a dataset of an earlier run as part of this one, without copying it."""
        self.written[name] = (path, fmt)

    def commit(self, records: dict[str, int] | None = None) -> None:
        """Marks the run complete; from now on readers see it as the current run."""
        records = records or {}
        rows = [(self.run_id, n, p, f, records.get(n)) for n, (p, f) in self.written.items()]
        spark = self.store.spark
        spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.store.root}/commits/{self.run_id}"
        )


class RunStore:
    """Runs under ``root``; the newest committed run is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> Run:
        """Starts a run; a start mark lets a later run tell an unfinished attempt from a finished one."""
        run = Run(self, new_run_id())
        self._mark("starts", [run.run_id])
        return run

    def _mark(self, kind: str, run_ids: list[str]) -> None:
        frame = self.spark.createDataFrame([(r,) for r in run_ids], _MARK_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{kind}/{new_run_id()}")

    def _marks(self, kind: str) -> DataFrame | None:
        return if_stored(lambda: self.spark.read.schema(_MARK_SCHEMA).json(f"{self.root}/{kind}/*"))

    def commits(self) -> DataFrame | None:
        return if_stored(lambda: self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits/*"))

    def committed(self) -> list[str]:
        """The ids of all committed runs, oldest first, from the names of their records alone."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/*/_SUCCESS")
        found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().getParent().getName() for status in found or [])

    def _run_ids(self, kind: str) -> set[str]:
        marks = self._marks(kind)
        return {r["run_id"] for r in marks.collect()} if marks is not None else set()

    def incomplete_runs(self) -> list[str]:
        """Runs that started but never committed and were not yet discarded.

        With one writer per store these are attempts that stopped part-way.
        """
        finished = self._run_ids("discards") | set(self.committed())
        return sorted(self._run_ids("starts") - finished)

    def discard_incomplete(self) -> list[str]:
        """Records unfinished attempts as discarded; their folders are never read, and stay untouched."""
        stopped = self.incomplete_runs()
        if stopped:
            self._mark("discards", stopped)
        return stopped

    def current_run(self) -> str | None:
        return max(self.committed(), default=None)

    def datasets(self, run_id: str | None = None) -> dict[str, tuple[str, str]]:
        """{dataset: (path, format)} of a committed run (default: the current one); reads that run's record only."""
        run_id = run_id or self.current_run()
        record = if_stored(lambda: self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits/{run_id}")) if run_id else None
        if record is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return {r["dataset"]: (r["path"], r["format"]) for r in record.collect()}

    def manifest(self, run_id: str | None = None) -> DataFrame:
        """The committed datasets of a run (default: the current one), as a DataFrame."""
        rows = [(run_id or "", n, p, f, None) for n, (p, f) in self.datasets(run_id).items()]
        return self.spark.createDataFrame(rows, _COMMIT_SCHEMA)

    def read(self, dataset: str, schema: T.StructType | None = None) -> DataFrame:
        """Reads a dataset of the current run."""
        found = self.datasets().get(dataset)
        if found is None:
            raise FileNotFoundError(f"dataset {dataset} is not in the current run of {self.root}")
        path, fmt = found
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)


class AppendTable:
    """A table that grows by whole batches: it consists of the batches of all committed runs.

    An append writes the new batch and then one commit record, so a reader
    sees either the table before the append or after it, never a half-written
    batch. Earlier batches are not listed again, and appends at the same time
    do not lose each other's rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.store = RunStore(spark, root)
        self.schema = schema

    def batches(self) -> list[tuple[str, str, str]]:
        commits = self.store.commits()
        return sorted((r["dataset"], r["path"], r["format"]) for r in commits.collect()) if commits is not None else []

    def read(self) -> DataFrame:
        paths = [p for _, p, _ in self.batches()]
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], self.schema)
        columns = [f.name for f in self.schema.fields]
        return spark.read.schema(self.schema).parquet(*paths).select(*columns)

    def append(self, batch: DataFrame) -> None:
        run = self.store.begin()
        run.write(f"batch-{run.run_id}", batch.select([f.name for f in self.schema.fields]))
        run.commit()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_dir(spark)}/fundlens/{purpose}/{new_run_id()}"


# Folders that ``materialize`` made within the current ``stages_released`` block.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def stages_released(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediates made within the block when it ends.

    Jobs that store their result use it themselves. Around a job with a lazy
    result, write or collect that result inside the block:

        with stages_released(spark):
            jobs.leaderboard(spark, folder).write.parquet(target)
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(token)
        context = spark.sparkContext
        for folder in made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared work folder and reads it back.

    An intermediate that several branches of a plan consume (the metrics
    panel feeds ranks, medians, latest rows and scores) is otherwise
    recomputed by each branch. The written table cuts the lineage, so a
    lost executor re-reads files instead of recomputing the panel, and
    later scans get column pruning and filter pushdown.
    """
    path = fresh_folder(df.sparkSession, f"stage/{purpose}")
    made = _stages.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
