"""Publishing a set of output tables together.

Each run writes its tables under ``<root>/runs/<run_id>/<table>`` and then
appends one row to the commit log ``<root>/_commits``. Readers resolve the
latest committed run, so they never see tables from different runs, and a run
that stops before its commit leaves the previous set in place. Restarting
simply starts a new run; nothing already published is rewritten or deleted.

A table can also be stored in buckets. Its commit then lists the folders, of this
run and earlier ones, whose buckets make up the table (``parts``), so a run writes
only the buckets that it changes.

Parquet appends of the commit log go through Spark's output committer, which
makes each commit row appear atomically.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Of the stored tables: a quarter smaller than Spark's default, and no slower to write.
COMPRESSION = "zstd"

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("info", T.StringType(), True),
])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{work_root(spark)}/vigilflow/{purpose}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableSet:
    """Tables under ``root`` published together, one committed run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of a run and return it read back from storage."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(run_id, name))
        return self.spark.read.parquet(self.path(run_id, name))

    def write_buckets(self, run_id: str, name: str, frames: list[DataFrame], gather: bool = True) -> dict:
        """Write rows into a folder for each value of their ``bucket`` column; return the part to list in a commit.

        The frames are written one after another. With ``gather`` small buckets share a
        task and large ones are split over several. Without it no row moves to another
        task, and every task writes a file for each bucket it meets: for large tables, and
        for rows that lie in buckets already.
        """
        path = self.path(run_id, name)
        for i, df in enumerate(frames):
            rows = df.hint("rebalance", "bucket") if gather else df
            rows.write.mode("append" if i else "overwrite").option("compression", COMPRESSION).partitionBy("bucket").parquet(path)
        present = self.spark.read.schema(frames[0].schema).parquet(path).select("bucket").distinct().collect()
        return {"folder": path, "buckets": sorted(r.bucket for r in present)}

    def read_parts(self, parts: list[dict], schema: T.StructType, only: set[int] | None = None) -> DataFrame:
        """The rows of all listed buckets, or of those in ``only``, without the bucket column."""
        paths = [f"{part['folder']}/bucket={b}" for part in parts for b in part["buckets"] if only is None or b in only]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema).limit(0)  # the limit lets joins see that it is empty

    def commit(self, run_id: str, info: dict) -> None:
        row = [(run_id, dt.datetime.now(dt.timezone.utc), json.dumps(info, sort_keys=True, default=str))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def _commit_row(self, run_id: str | None = None) -> T.Row | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit yet
        if run_id is not None:
            log = log.where(log.run_id == run_id)
        rows = log.orderBy(log.committed_at.desc(), log.run_id.desc()).limit(1).collect()
        return rows[0] if rows else None

    def _latest(self) -> T.Row | None:
        return self._commit_row()

    def current_run(self) -> str | None:
        latest = self._latest()
        return latest.run_id if latest else None

    def info(self) -> dict:
        latest = self._latest()
        return json.loads(latest.info) if latest and latest.info else {}

    def location(self, name: str, run_id: str | None = None) -> str:
        """Storage path of table ``name`` in a committed run (the latest by default).

        A commit may point a table at a folder outside its run folder, such as
        an append-only table that grows across runs.
        """
        row = self._commit_row(run_id)
        if row is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        info = json.loads(row.info) if row.info else {}
        return info.get("locations", {}).get(name, self.path(row.run_id, name))

    def writer(self, name: str) -> str | None:
        """The run that wrote published table ``name``; a later run may have taken it over as it was."""
        return self.info().get("writers", {}).get(name, self.current_run())

    def parts(self, name: str, run_id: str | None = None) -> tuple[list[dict], T.StructType] | None:
        """The parts and the schema of a table stored in buckets; None for a table with a folder of its own."""
        row = self._commit_row(run_id)
        info = json.loads(row.info) if row and row.info else {}
        if name not in info.get("parts", {}):
            return None
        return info["parts"][name], T.StructType.fromJson(info["schemas"][name])

    def table(self, name: str, run_id: str | None = None) -> DataFrame:
        stored = self.parts(name, run_id)
        return self.read_parts(*stored) if stored else self.spark.read.parquet(self.location(name, run_id))
