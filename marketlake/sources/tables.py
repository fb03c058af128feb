"""Reading the shop's source tables.

Sources are read with their declared all-text schema, so Parquet pushes down
only the requested columns, and a column missing from a file shows up as a
contract failure rather than a silent NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.contracts import SOURCES

def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed source table read with its declared all-text schema (never inferred).

    Only the contract's columns are read, so Parquet prunes everything else;
    a file whose header drifted is caught by the header check of the loads.
    """
    return spark.read.schema(SOURCES[name]).parquet(source_path(root, name))


def with_lineage(df: DataFrame, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Add the batch id and the single load time shared by the whole load."""
    return df.withColumns({
        "_batch_id": F.lit(batch_id),
        "_loaded_at": F.lit(loaded_at).cast("timestamp"),
    })


class RawTables:
    """The raw layer: one DataFrame per source, each with ``_batch_id`` and ``_loaded_at``.

    Built either straight from landed source files (one shared load time) or
    from the batch tables written by the loader. Tables are opened on first
    use, so a job only touches the sources it reads.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, loaders: dict | None = None):
        self.tables = dict(tables or {})
        self._loaders = dict(loaders or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = self._loaders[name]()
        return self.tables[name]

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy with one table replaced."""
        out = RawTables(self.tables, self._loaders)
        out.tables[name] = df
        return out

    @classmethod
    def from_source_dir(cls, spark: SparkSession, root: str, loaded_at: dt.datetime | None = None,
                        batch_id: str = "source") -> "RawTables":
        loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

        def loader(name):
            return lambda: with_lineage(read_source(spark, root, name), batch_id, loaded_at)
        return cls(loaders={name: loader(name) for name in SOURCES})

    @classmethod
    def from_raw_store(cls, spark: SparkSession, raw_root: str) -> "RawTables":
        from marketlake.sources.loader import read_raw_table

        def loader(name):
            return lambda: read_raw_table(spark, raw_root, name)
        return cls(loaders={name: loader(name) for name in SOURCES})
