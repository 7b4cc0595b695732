"""Writing results: published refreshes and current-state tables merged batch by batch.

Both use only appends, so nothing a reader may be using is rewritten and
nothing is deleted:

* ``publish`` appends each output under a fresh ``refresh_id`` partition,
  then appends one marker row naming it.  Readers take, per key, the refresh
  of the latest marker, so a refresh stopped half-way is never visible, and
  a rerun replaces a period's outputs while leaving other periods alone.
  Spark's commit protocol makes each append atomic.
* ``MergedTable`` keeps current-state data.  Each batch appends its rows under
  a fresh version and one marker commits it; readers merge the committed
  versions.  From time to time the merged rows are written as a new base, so
  a read never opens more than the base and the batches since.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.extracts import conform

MARKERS = "_published"
MARKER_SCHEMA = T.StructType([
    T.StructField("output_key", T.StringType()),
    T.StructField("refresh_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.StringType()),
])


def _read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its path does not exist yet (nothing committed so far)."""
    try:
        return read()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _new_id() -> str:
    # A leading letter keeps partition values textual when folders are read back.
    return "v" + uuid.uuid4().hex


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_refresh_id() -> str:
    return _new_id()


def stage(root: str, output_key: str, refresh_id: str, table: str, df: DataFrame) -> None:
    """Write ``df`` as ``table`` of an uncommitted refresh; readers do not see it yet."""
    df.write.parquet(refresh_path(root, table, output_key, refresh_id))


def commit(spark: SparkSession, root: str, output_key: str, refresh_id: str, tables: Sequence[str]) -> None:
    """Make a staged refresh the visible one for ``output_key``."""
    marker = spark.createDataFrame([(output_key, refresh_id, _now(), ",".join(sorted(tables)))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(os.path.join(root, MARKERS))


def publish(spark: SparkSession, root: str, output_key: str, tables: dict[str, DataFrame]) -> str:
    """Stage every table under a new refresh of ``output_key``, then commit it."""
    refresh_id = new_refresh_id()
    for name, df in tables.items():
        stage(root, output_key, refresh_id, name, df)
    commit(spark, root, output_key, refresh_id, list(tables))
    return refresh_id


def refresh_path(root: str, table: str, output_key: str, refresh_id: str) -> str:
    """Folder of one table of one refresh, for reading back before it is committed."""
    return os.path.join(root, table, f"output_key={output_key}", f"refresh_id={refresh_id}")


def latest_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """One row per output key: the refresh of its latest committed marker."""
    markers = spark.read.schema(MARKER_SCHEMA).json(os.path.join(root, MARKERS))
    return markers.groupBy("output_key").agg(F.max_by("refresh_id", "committed_at").alias("refresh_id"))


def read_published(spark: SparkSession, root: str, table: str, output_key: str | None = None) -> DataFrame:
    """The committed rows of ``table``: the latest refresh of each key, or of ``output_key`` only."""
    latest = latest_refreshes(spark, root)
    if output_key is not None:
        latest = latest.where(F.col("output_key") == F.lit(output_key))
    rows = spark.read.parquet(os.path.join(root, table))
    return rows.join(latest, ["output_key", "refresh_id"], "left_semi").drop("refresh_id", "output_key")


class Part(NamedTuple):
    """A dataset of a ``MergedTable``: its columns and how its rows are merged.

    ``merge`` must give the same for merged rows and new ones together as for all
    the rows they came from: the latest version of each key, a sum of sums, a maximum.
    Files are written in the order of ``sorted_by``, so that a reader of a range opens few of them.
    """

    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    sorted_by: str | None = None


MERGE_MARKER = "version string, seq bigint, parts array<string>, committed_at timestamp"


class MergedTable:
    """Datasets kept by appending batches and merging on read, for a single writer at a time.

    A batch's datasets become visible together, when its marker is written.  After
    ``compact_after`` batches the merged rows are written as a new base.
    """

    def __init__(self, spark: SparkSession, root: str, parts: Mapping[str, Part], compact_after: int = 50):
        self.spark = spark
        self.root = root
        self.parts = dict(parts)
        self.compact_after = compact_after

    def _path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def _markers(self, *names: str) -> DataFrame | None:
        return _read_if_present(lambda: self.spark.read.schema(MERGE_MARKER).json(self._path(*names)))

    def _live(self) -> tuple[Row | None, list[Row]]:
        """The latest base and the batches committed after it: at most ``compact_after`` small rows."""
        bases = self._markers("_bases")
        base = None if bases is None else bases.orderBy(F.desc("seq")).first()
        later = self._markers("_batches", base["version"] if base else "first")
        return base, [] if later is None else later.orderBy("seq").collect()

    def last_batch(self) -> int:
        """Number of the latest committed batch, -1 before the first."""
        base, later = self._live()
        return max([m["seq"] for m in [base, *later] if m], default=-1)

    def read(self, name: str) -> DataFrame:
        """The merged rows of a dataset as of the last committed batch."""
        base, later = self._live()
        folders = [self._path(name, m["version"]) for m in [base, *later] if m and name in m["parts"]]
        schema, merge, _ = self.parts[name]
        return merge(self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema))

    def _write(self, folder: str, seq: int, rows: Mapping[str, DataFrame]) -> None:
        version = _new_id()
        for name, df in rows.items():
            part = self.parts[name]
            df = df.sort(part.sorted_by) if part.sorted_by else df
            conform(df, part.schema).write.parquet(self._path(name, version))
        marker = self.spark.createDataFrame([(version, seq, list(rows), _now())], MERGE_MARKER)
        marker.coalesce(1).write.mode("append").json(self._path(folder))

    def merge_batch(self, seq: int, rows: Mapping[str, DataFrame]) -> None:
        """Append batch number ``seq``; one that is committed already changes nothing."""
        base, later = self._live()
        if seq <= max([m["seq"] for m in [base, *later] if m], default=-1):
            return
        merged = {name: self.parts[name].merge(df) for name, df in rows.items()}
        self._write(os.path.join("_batches", base["version"] if base else "first"), seq, merged)
        if len(later) + 1 >= self.compact_after:
            self._write("_bases", seq, {name: self.read(name) for name in self.parts})
