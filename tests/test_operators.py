"""Skew-safe scans, top-1 per key, Type 2 versions and the as-of join against brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from marketlake.operators.scd2 import as_of_join, scd2
from marketlake.operators.sequence import scan
from marketlake.operators.topk import first_per_key

T0 = dt.datetime(2021, 1, 1)


def events(n=400, keys=("hot",) * 6 + ("a", "b", "c"), seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(keys)
        t = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
        v = rnd.choice([None, 1, 2, 3, 4])
        rows.append((k, t, i, v))
    return rows


def test_scan_equals_single_window(spark):
    df = spark.createDataFrame(events(), "k string, t timestamp_ntz, i long, v int")
    got = scan(df, ["k"], [F.col("t"), F.col("i")], F.to_date("t"),
               prev={"p": F.col("v")}, next={"n": F.col("v")},
               count={"c": F.col("v") > 2}, max_before={"m": F.col("v")})
    w = Window.partitionBy("k").orderBy("t", "i")
    expected = df.select(
        "*",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("n"),
        F.sum(F.when(F.col("v") > 2, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("c"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
    )
    assert sorted(got.collect()) == sorted(expected.collect())


def test_scan_without_key(spark):
    df = spark.createDataFrame(events(120), "k string, t timestamp_ntz, i long, v int")
    got = scan(df, [], [F.col("i")], F.floor(F.col("i") / 10), max_before={"m": F.col("v")})
    rows = sorted(df.collect(), key=lambda r: r["i"])
    best, want = None, {}
    for r in rows:
        want[r["i"]] = best
        if r["v"] is not None:
            best = r["v"] if best is None else max(best, r["v"])
    assert {r["i"]: r["m"] for r in got.collect()} == want


def test_first_per_key_matches_row_number(spark):
    rows = [(k, t, i, v) for k, t, i, v in events(300)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i long, v int")
    got = first_per_key(df, ["k"], [("v", "desc"), ("t", "asc"), ("i", "asc")])
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last(), F.col("t").asc_nulls_last(), "i")
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert sorted(got.collect()) == sorted(expected.collect())


def brute_scd2(rows):
    """Versions from (person, time, address-or-None, id) observations, the straightforward way."""
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for person, obs in by.items():
        obs.sort(key=lambda r: (r[1], r[2] is None, r[2] or "", r[3]))
        kept, prev = [], None
        for r in obs:
            if r[2] != prev:
                kept.append(r)
            prev = r[2]
        for n, r in enumerate(kept):
            nxt = kept[n + 1][1] if n + 1 < len(kept) else None
            out.append((person, r[2], r[1], nxt, nxt is None, n + 1))
    return sorted(out, key=lambda x: (x[0], x[5]))


def test_scd2_against_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        person = rnd.choice(["hot"] * 5 + ["p1", "p2"])
        t = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 30))
        addr = rnd.choice(["A", "B", None, "C"])
        rows.append((person, t, addr, f"o{i:04d}"))
    # A -> B -> A at distinct times, a leading NULL, and two addresses at one instant.
    rows += [("x", T0, None, "x0"), ("x", T0 + dt.timedelta(days=1), "A", "x1"),
             ("x", T0 + dt.timedelta(days=2), "B", "x2"), ("x", T0 + dt.timedelta(days=3), "A", "x3"),
             ("x", T0 + dt.timedelta(days=3), "B", "x4")]
    df = spark.createDataFrame(rows, "p string, t timestamp_ntz, a string, id string")
    v = scd2(df, "p", F.col("a"), "t", tiebreak=["id"])
    got = sorted([(r["p"], r["a"], r["valid_from"], r["valid_to"], r["is_current"], r["version_number"])
                  for r in v.collect()], key=lambda x: (x[0], x[5]))
    assert got == brute_scd2(rows)
    x = [g for g in got if g[0] == "x"]
    assert [g[1] for g in x] == ["A", "B", "A", "B"]
    assert x[2][2] == x[2][3]


def test_as_of_join_against_range_join(spark):
    rnd = random.Random(11)
    versions, v_rows = {}, []
    for p in ["hot", "p1", "p2"]:
        starts = sorted({T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 20)) for _ in range(8)})
        starts.insert(2, starts[2])
        for n, s in enumerate(starts):
            end = starts[n + 1] if n + 1 < len(starts) else None
            v_rows.append((p, s, end, n + 1, f"{p}-v{n + 1}"))
    facts = [(f"f{i}", rnd.choice(["hot", "hot", "p1", "p2", "none"]),
              T0 + dt.timedelta(hours=rnd.randrange(-24, 24 * 22))) for i in range(300)]
    facts.append(("at_start", "hot", v_rows[0][1]))
    vdf = spark.createDataFrame(v_rows, "p string, vf timestamp_ntz, vt timestamp_ntz, seq long, sk string")
    fdf = spark.createDataFrame(facts, "fid string, p string, t timestamp_ntz")
    got = as_of_join(fdf, "p", "t", vdf, "vf", "vt", "seq", ["sk"], ["fid"])
    expected = fdf.alias("f").join(
        vdf.alias("v"), (F.col("f.p") == F.col("v.p")) & (F.col("v.vf") <= F.col("f.t"))
        & (F.col("v.vt").isNull() | (F.col("f.t") < F.col("v.vt"))), "left").select("f.fid", "f.p", "f.t", "v.sk")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == len(facts)


def test_global_ntile_matches_window_ntile(spark):
    from decimal import Decimal

    from marketlake.operators.rank import global_ntile, magnitude_bucket_desc
    rnd = random.Random(5)
    for n_rows in [1, 3, 4, 5, 7, 50, 203]:
        rows = [(f"s{i:04d}", rnd.choice([None, Decimal("0.00"), Decimal("10.00"), Decimal(rnd.randrange(1, 10**6)) / 100]))
                for i in range(n_rows)]
        df = spark.createDataFrame(rows, "seller_id string, gmv decimal(22,2)")
        got = global_ntile(df, 4, [F.col("gmv").isNull(), -F.col("gmv"), F.col("seller_id")],
                           magnitude_bucket_desc(F.col("gmv")), "q")
        expected = df.withColumn("q", F.ntile(4).over(Window.orderBy(F.col("gmv").desc_nulls_last(), "seller_id")))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
