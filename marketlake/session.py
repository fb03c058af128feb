"""Session settings and shared scratch space.

The warehouse assumes UTC, ANSI casts (bad text fails the job instead of
turning into NULL) and adaptive query execution, which re-plans joins at run
time: a join side whose measured shuffle output is below the adaptive
broadcast threshold is broadcast, larger sides stay sort-merge joins, and
skewed partitions of a sort-merge join are split.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only join sides whose size is known to be small: 10 MB by
    # file statistics at planning time, 32 MB by measured shuffle output at run time.
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Remove checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketlake",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the warehouse relies on.

    On a cluster, pass the cluster's master and a shuffle partition count of
    roughly input bytes / 128 MB; the scratch folder comes from the cluster's
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the SQL settings the warehouse depends on for correct results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


@contextmanager
def shuffled_joins(spark: SparkSession):
    """Joins that run inside shuffle both sides, so that no table passes through the driver.

    For work that is repeated for each batch: there, even small broadcasts add up to many times the size of the tables.
    """
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered; on a cluster a missing setting is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="marketlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: Spark
    cannot reuse a shuffle whose branches prune columns differently, so
    without this each branch would recompute the whole upstream. The
    checkpoint is reliable (shared storage), so a lost executor does not
    lose it, and it cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str):
    """The Parquet table at ``path`` read with ``schema``, or an empty table when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists, checked while planning a read (no Spark job)."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.schema("_probe string").parquet(path)
        return True
    except AnalysisException:
        return False
