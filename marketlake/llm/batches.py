"""Shared helpers: running a function over slices of Arrow batches, and the learning fold of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

#: Rows handled at once, which bounds the memory of a Python worker by a few hundred texts.
SLICE_ROWS = 400
#: Where :func:`stored` has put the tables that this process still knows.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows; it returns the output columns by name, in schema order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, rows)))

    return df.mapInArrow(run, schema)


def fold(doc_id: Column, folds: int = 4) -> Column:
    """Fold of a row by the CRC-32 of its id written as text; a NULL id falls into fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_share(count: int, limit: int) -> float:
    """Share of ``count`` rows to keep so that about ``limit`` rows remain."""
    return 1.0 if count <= limit else limit / count


def distinct_texts(rows: DataFrame, label: str) -> dict:
    """Number of distinct values of ``text`` for each label; hashes stand for the texts, so no text is shuffled."""
    counts = rows.groupBy(label).agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    return {r[label]: r["texts"] for r in counts.collect()}


def unit_hash(*columns: Column) -> Column:
    """A repeatable number in [0, 1) for each row, used to draw samples that do not depend on partitions."""
    return F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder of the session and read back.

    This cuts the lineage: executors can be lost without repeating the work, and later steps read only the columns
    that they use.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` has written. Nothing may read them any more."""
    for table in tables:
        spark, path = table.sparkSession, _FOLDERS.pop(table, None)
        if path:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
