"""Run a function over the texts of a table in Arrow batches, beside the untouched rows they belong to."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from storepulse.session import shared_dir

# Texts that a function gets at once: a part of an Arrow batch, as results can be many times as large.
ROWS_AT_ONCE, BYTES_AT_ONCE = 500, 4_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again: smaller than a checkpoint, and as safe from lost executors."""
    path = shared_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _give_memory_back() -> None:
    """Return freed memory to the system: a worker is used again by later stages, beside the executor's own growing heap."""
    pa.default_memory_pool().release_unused()
    if hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts that keep to both bounds, or hold one text that is longer."""
    start = 0
    while start < batch.num_rows:
        rows = min(ROWS_AT_ONCE, batch.num_rows - start)
        while rows > 1 and batch.column(1).slice(start, rows).nbytes > BYTES_AT_ONCE:
            rows //= 2
        yield batch.slice(start, rows)
        start += rows


def _values(column: pa.Array) -> list:
    """The values as a list, None for null.  Lists of whole numbers stay arrays, as an object for each number would take most of the time."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    numbers, edges = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return [numbers[a:b] if valid else None for a, b, valid in zip(edges, edges[1:], column.is_valid().to_pylist(), strict=False)]


def utf8(column: str) -> Column:
    return F.col(column).cast("binary")


def map_texts(
    df: DataFrame,
    text: Column,
    function: Callable[[list], Sequence[Sequence]],
    outputs: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` as one struct column ``row``, beside what ``function`` returns for each value of ``text``.

    ``function`` gets a batch of values as a list (None for null, an array for a list
    of whole numbers) and returns one sequence of values per column of the DDL string
    ``outputs``.
    ``keep`` names the columns that ``row`` carries; without it, all.  As the
    input's columns stay inside ``row``, none of their names can clash.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"), text.alias("text"))
    found = StructType.fromDDL(outputs)
    arrow = to_arrow_schema(found)

    def run(batches):
        for batch in batches:
            for part in _parts(batch):
                columns = function(_values(part.column(1)))
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["row", *arrow.names])
                del part, columns, arrays
        _give_memory_back()

    return rows.mapInArrow(run, StructType([StructField("row", rows.schema["row"].dataType), *found.fields]))
