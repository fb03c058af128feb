"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is a prime. The shards take turns,
each claiming its most preferred free slot, until the table is full. Shares are therefore equal to within one slot
for each shard, and when a shard leaves or joins, few rows of the others move. A row's slot is a hash of its key;
the table is a few thousand rows, so that a broadcast join places a row in constant time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime: every step from 1 to one less then visits all slots.
SLOTS = 65537


def preference(shard: str, slots: int = SLOTS) -> tuple[int, int]:
    """First slot and step of the shard's order of preference."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Owner of each slot as an index into ``shards``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime, at least the number of shards")
    owner = [-1] * slots
    at, step = map(list, zip(*(preference(shard, slots) for shard in shards), strict=True))
    free = slots
    while free:
        for i in range(min(len(shards), slots)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                break
    return owner


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """Slot of a row by its key columns; a row whose key is NULL has a slot too."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) with one row for each slot."""
    return spark.createDataFrame([(i, shards[k]) for i, k in enumerate(fill_table(shards, slots))],
                                 "slot int, shard string")


def place(rows: DataFrame, key: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``; columns of those names are replaced.

    Every row is placed: rows with equal keys share a shard, and so do all rows whose key is NULL. Choose a key that
    identifies a row, such as its id; a key that many rows share puts them together.
    """
    table = lookup_table(rows.sparkSession, shards, slots)
    placed = rows.drop("shard").withColumn("slot", slot_of(*[F.col(k) for k in key], slots=slots))
    # The table has a fixed number of rows, so its broadcast does not grow with the data.
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")
