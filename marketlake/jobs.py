"""Entry points: each job takes a session and the folder of landed source tables.

Every function here reads the source tables under ``data_dir`` (one Parquet
file per source, all columns text) and returns the job's result as a
DataFrame without collecting it. Jobs that store tables write under a fresh
folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import analyses, quality, risk, staging, suite, timelines
from marketlake.plans.warehouse import Warehouse
from marketlake.session import apply_settings, new_work_dir


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The model graph over the landed tables in ``data_dir`` (session set to UTC and ANSI casts)."""
    apply_settings(spark)
    return Warehouse.from_source_dir(spark, data_dir)


def _model(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(warehouse(spark, data_dir), name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` model built from the source tables in ``data_dir``."
    return job


staged_orders = _model("staged_orders")
staged_order_items = _model("staged_order_items")
staged_payments = _model("staged_payments")
latest_review_per_order = _model("latest_review_per_order")
staged_customers = _model("staged_customers")
staged_sellers = _model("staged_sellers")
staged_products = _model("staged_products")
zip_centroids = _model("zip_centroids")
address_observations = _model("address_observations")
order_item_totals = _model("order_item_totals")
order_payment_totals = _model("order_payment_totals")
calendar_dim = _model("calendar_dim")
product_dim = _model("product_dim")
seller_dim = _model("seller_dim")
customer_history_dim = _model("customer_history_dim")
customer_version_at_purchase = _model("customer_version_at_purchase")
order_fact = _model("order_fact")
category_share_monthly = _model("category_share_monthly")
category_price_bands = _model("category_price_bands")
seller_performance = _model("seller_performance")
delivery_review_impact = _model("delivery_review_impact")
seller_gmv_concentration = _model("seller_gmv_concentration")
price_band_totals = _model("price_band_totals")
approx_monthly_buyers = _model("approx_monthly_buyers")
delivery_days_quantiles = _model("delivery_days_quantiles")


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that sell in one order, and their lift over chance."""
    w = warehouse(spark, data_dir)
    return analyses.categories_bought_together(w.priced_lines, w.product_dim)


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distance, delivery time and lateness of each lane from seller state to customer state."""
    w = warehouse(spark, data_dir)
    return analyses.delivery_lane_performance(w.priced_lines, w.seller_dim, w.staged_orders, w.staged_customers,
                                              w.zip_centroids, w.order_fact)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases by month of first purchase and months since."""
    return analyses.customer_cohort_retention(warehouse(spark, data_dir).order_fact)


def low_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs that mark bad reviews in each category."""
    w = warehouse(spark, data_dir)
    reviews = staging.latest_review_per_order(w.raw["order_reviews"], keep=("review_comment_message",))
    return analyses.low_review_terms(reviews, w.staged_order_items, w.staged_products)


def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue orders per stage at the end of each day."""
    w = warehouse(spark, data_dir)
    return timelines.daily_open_orders(w.staged_orders, w.order_item_totals)


def seller_history_at_purchase(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """The recent record of each order's sellers, as known when it was placed."""
    w = warehouse(spark, data_dir)
    return timelines.seller_history_at_purchase(w.staged_orders, w.staged_order_items, w.raw["order_reviews"], days)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each order of the last three months is to miss its promised date."""
    w = warehouse(spark, data_dir)
    known = risk.known_at_purchase(w.staged_orders, w.staged_order_items, w.staged_customers, w.staged_products, w.seller_dim,
                                   w.zip_centroids)
    return risk.late_delivery_risk(known, w.staged_orders)


def staged_order_items_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines without the lineage columns."""
    return warehouse(spark, data_dir).staged_order_items.drop("_batch_id", "_loaded_at")


def write_table(spark: SparkSession, df: DataFrame, name: str, partition: tuple | None = None) -> DataFrame:
    """Write ``df`` whole (overwrite) as table ``name`` under the scratch folder and return the written table.

    ``partition`` is an optional ``(column, expression)`` laid out as
    partition folders; it is dropped again from the returned table.
    """
    path = f"{new_work_dir(spark, 'tables')}/{name}"
    if partition:
        col, expr = partition
        df.withColumn(col, expr).hint("rebalance", col).write.mode("overwrite").partitionBy(col).parquet(path)
        return spark.read.parquet(path).select(*df.columns)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact built from the source tables (one load time), written partitioned by purchase month."""
    fact = warehouse(spark, data_dir).order_line_fact
    return write_table(spark, fact, "order_line_fact",
                       ("purchase_month", F.trunc(F.col("purchased_at").cast("date"), "month")))


def category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category performance, written as a mart table rebuilt whole."""
    return write_table(spark, warehouse(spark, data_dir).category_monthly, "category_monthly")


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broken data-quality rule, written as a quality table rebuilt whole."""
    return write_table(spark, warehouse(spark, data_dir).quality_issues, "quality_issues")


quality_summary = _model("quality_summary")
quality_report = _model("quality_report")


def _checked(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse whose shared models are written once under the scratch folder."""
    w = warehouse(spark, data_dir)
    w.materialize_all(new_work_dir(spark, "models"))
    return w


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values occurring more than once in the declared unique columns."""
    return quality.unique_key_violations(warehouse(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared not-null columns that have any."""
    return quality.not_null_violations(warehouse(spark, data_dir))


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted lists for status, review score and price band."""
    return quality.accepted_value_violations(warehouse(spark, data_dir))


def orphan_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys without a parent row."""
    return quality.orphan_key_violations(warehouse(spark, data_dir))


def expression_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the row-level business assertions."""
    return quality.expression_violations(warehouse(spark, data_dir))


def customer_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one person's customer versions with overlapping validity."""
    return quality.customer_version_overlaps(warehouse(spark, data_dir).customer_history_dim)


def current_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons without exactly one current customer version."""
    w = warehouse(spark, data_dir)
    return quality.current_version_counts(w.address_observations, w.customer_history_dim)


def point_in_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose attached customer version has another address than the order."""
    w = warehouse(spark, data_dir)
    return quality.point_in_time_mismatches(w.order_line_fact, w.staged_orders, w.staged_customers,
                                            w.customer_history_dim)


def fact_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and price total of the stored line fact against the raw lines."""
    return quality.fact_raw_reconciliation(warehouse(spark, data_dir).raw["order_items"], order_line_fact(spark, data_dir))


def share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose category GMV shares do not add up to one."""
    return quality.share_sum_check(warehouse(spark, data_dir).category_share_monthly)


def payment_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with items whose payments differ; warns above 1%."""
    return quality.payment_mismatch_rate(warehouse(spark, data_dir).order_fact)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared test over models written once; a written model is published unless what it reads failed an error test."""
    w = _checked(spark, data_dir)
    results = suite.data_test_suite(spark, w)
    results = spark.createDataFrame(results.collect(), results.schema)
    blocked = suite.dependants_of({r["model"] for r in results.where("status = 'fail'").collect()})
    catalog = suite.Catalog(spark, new_work_dir(spark, "published"))
    catalog.register([(name, "tested", path) for name, path in w.written.items() if name not in blocked])
    return results


def mart_contract_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract check and gated publish of the customer dimension and the line fact.

    Each model is written as a candidate, checked, and published to a catalog
    under the scratch folder only when it passes; the violations are returned.
    """
    w = warehouse(spark, data_dir)
    catalog = suite.Catalog(spark, new_work_dir(spark, "published"))
    dim = catalog.publish_checked(w.customer_history_dim, "customer_history_dim")
    fact = catalog.publish_checked(w.order_line_fact, "order_line_fact",
                                   partition=("purchase_month", F.trunc(F.col("purchased_at").cast("date"), "month")))
    return dim.unionByName(fact)


# -- order message stream -------------------------------------------------------

def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order messages: offset, arrival time and message text."""
    apply_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/order_messages.parquet").select(
        F.col("msg_offset").cast("long"), F.col("arrival_ts").cast("timestamp"), F.col("value").cast("string"))


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message table read as a stream source."""
    from marketlake.streaming.runner import read_message_files
    return read_message_files(spark, f"{data_dir.rstrip('/')}/order_messages.parq[u]et")


class StreamRun:
    """One drained run of the order streams over the landed messages, stored under the scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str, with_kept: bool = False):
        from marketlake.streaming.runner import run_order_streams
        from marketlake.streaming.store import StreamStore
        apply_settings(spark)
        self.work = new_work_dir(spark, "stream")
        self.store = StreamStore(spark, f"{self.work}/tables")
        self.checkpoints = f"{self.work}/checkpoints"
        self.reports = run_order_streams(spark, message_stream(spark, data_dir), self.store, self.checkpoints,
                                         with_kept=with_kept)


def message_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's typed fields and its quarantine reason, if any."""
    from marketlake.streaming.messages import classify_messages
    return classify_messages(messages(spark, data_dir))


def daily_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily totals of distinct valid purchases, late ones included."""
    from marketlake.streaming.messages import daily_purchase_totals as totals, parse_messages
    return totals(parse_messages(messages(spark, data_dir)))


def milestone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestone events derived from the order tables."""
    from marketlake.streaming.events import milestone_events as events
    w = warehouse(spark, data_dir)
    return events(w.staged_orders, w.order_item_totals)


def event_json_export(spark: SparkSession, data_dir: str, records_per_file: int = 5000) -> DataFrame:
    """Publish milestone events as JSON-lines files under the scratch folder and read them back."""
    from marketlake.streaming.events import publish_events, read_published
    path = new_work_dir(spark, "events-json")
    publish_events(milestone_events(spark, data_dir), path, records_per_file)
    return read_published(spark, path)


def order_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored by the order stream, each valid event id once."""
    return StreamRun(spark, data_dir).store.events()


def quarantine_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages stored by the order stream, each distinct text once."""
    return StreamRun(spark, data_dir).store.quarantine()


def order_stage_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stage and milestone times per order after the stream run."""
    return StreamRun(spark, data_dir).store.state()


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per stream query and micro-batch."""
    return StreamRun(spark, data_dir).store.batch_log()


def daily_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final daily purchase windows stored by the watermarked daily query."""
    return StreamRun(spark, data_dir).store.daily().select(
        "purchase_date", "orders", "items_value", "freight_value", "batch_id")


def purchase_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases kept by watermark deduplication (late ones dropped)."""
    return StreamRun(spark, data_dir, with_kept=True).store.kept_purchases().drop("batch_id")


def overdue_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders past their promised date, by the order stream read to its end."""
    from marketlake.streaming.runner import drain_order_stages
    from marketlake.streaming.store import StreamStore
    w, work = warehouse(spark, data_dir), new_work_dir(spark, "stages")
    store = StreamStore(spark, f"{work}/tables")
    drain_order_stages(message_stream(spark, data_dir), store, f"{work}/checkpoints")
    return analyses.overdue_open_orders(store.stages(), w.staged_orders)


def stalled_purchase_alerts(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """Purchases that got no further within ``hours``, by the order stream read to its end."""
    from marketlake.streaming.runner import drain_purchase_alerts
    from marketlake.streaming.store import StreamStore
    apply_settings(spark)
    work = new_work_dir(spark, "alerts")
    store = StreamStore(spark, f"{work}/tables")
    drain_purchase_alerts(message_stream(spark, data_dir), store, f"{work}/checkpoints", hours)
    return store.alerts()


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of two runs over the same checkpoints: the second finds no new data."""
    from marketlake.streaming.runner import progress_rows, run_order_streams
    run = StreamRun(spark, data_dir)
    again = run_order_streams(spark, message_stream(spark, data_dir), run.store, run.checkpoints)
    first = progress_rows(spark, "run-1", run.reports)
    last = {r["query"]: r["last_watermark"] for r in first.collect()}
    return first.unionByName(progress_rows(spark, "run-2", again, last))


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events and quarantine checked against the messages."""
    from marketlake.streaming.checks import event_reconciliation as check
    from marketlake.streaming.messages import parse_messages
    run = StreamRun(spark, data_dir)
    return check(parse_messages(messages(spark, data_dir)), run.store.events(), run.store.quarantine())


def order_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose tracked stage differs from their stored history."""
    from marketlake.streaming.checks import order_state_reconciliation as check
    run = StreamRun(spark, data_dir)
    return check(run.store.state(), run.store.events())


def daily_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily windows against on-time and all-purchase bounds."""
    from marketlake.streaming.checks import daily_window_reconciliation as check
    from marketlake.streaming.messages import parse_messages
    run = StreamRun(spark, data_dir)
    return check(parse_messages(messages(spark, data_dir)), run.store.daily())


def stream_batch_event_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events that disagree with milestone events from the order tables."""
    from marketlake.streaming.checks import stream_batch_event_agreement as check
    run = StreamRun(spark, data_dir)
    return check(run.store.events(), milestone_events(spark, data_dir))


# -- loads ------------------------------------------------------------------------

def landed_sources(spark: SparkSession, data_dir: str, names=None) -> dict:
    """Landed source tables with the SHA-256 of each file, after a header check.

    The check compares each file's column names with its contract; any
    drift stops the load before anything is written.
    """
    from marketlake.sources.contracts import SOURCES
    from marketlake.sources.files import contracts_frame, header_report, source_checksum, stop_on_drift
    from marketlake.sources.loader import Landed
    from marketlake.sources.tables import read_source, source_path
    apply_settings(spark)
    names = list(names or SOURCES)
    paths = [source_path(data_dir, n) for n in names]
    headers = spark.createDataFrame(
        [(n, f"{n}.parquet", spark.read.parquet(p).columns) for n, p in zip(names, paths)],
        "source string, file_name string, names array<string>")
    stop_on_drift(header_report(headers, contracts_frame(spark, names)))
    return {n: Landed(read_source(spark, data_dir, n), source_checksum(spark, p)) for n, p in zip(names, paths, strict=True)}


def purchase_span(spark: SparkSession, data_dir: str):
    """First and last purchase time of the landed orders (one global aggregate)."""
    from marketlake.sources.loader import purchase_time
    from marketlake.sources.tables import read_source
    orders = read_source(spark, data_dir, "market_orders")
    row = orders.select(purchase_time(orders).alias("t")).agg(F.min("t"), F.max("t")).first()
    return row[0], row[1]


def _first_month(spark: SparkSession, data_dir: str):
    import datetime as dt
    lo, _ = purchase_span(spark, data_dir)
    start = dt.datetime(lo.year, lo.month, 1)
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def month_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first purchase month as one raw batch under the scratch folder; return its audit rows."""
    from marketlake.sources.loader import load_interval
    start, end = _first_month(spark, data_dir)
    landed = landed_sources(spark, data_dir)
    return load_interval(spark, landed, f"{new_work_dir(spark, 'raw')}", start, end)


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole purchase span as calendar-month batches; return one row per window and table."""
    import datetime as dt
    from marketlake.sources.loader import backfill_monthly
    lo, hi = purchase_span(spark, data_dir)
    audit = backfill_monthly(spark, landed_sources(spark, data_dir), new_work_dir(spark, "raw"), lo,
                             hi + dt.timedelta(seconds=1))
    return audit.select("batch_id", "table_name", "rows_loaded")


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four lookup tables into an empty raw store; return the tables refreshed."""
    from marketlake.sources.contracts import LOOKUP_SOURCES
    from marketlake.sources.loader import refresh_lookups
    return refresh_lookups(spark, landed_sources(spark, data_dir, LOOKUP_SOURCES), new_work_dir(spark, "raw"))


def month_reload_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first purchase month twice; raw rows after the second load equal those after the first."""
    from marketlake.sources.contracts import ORDER_SOURCES
    from marketlake.sources.loader import load_interval, read_audit, read_raw_table
    start, end = _first_month(spark, data_dir)
    batch_id = start.strftime("%Y-%m-%d")
    landed = landed_sources(spark, data_dir, ORDER_SOURCES)
    root = new_work_dir(spark, "raw")
    first = load_interval(spark, landed, root, start, end).select("table_name", F.col("rows_loaded").alias("first_rows"))
    first = spark.createDataFrame(first.collect(), "table_name string, first_rows bigint")
    load_interval(spark, landed, root, start, end)
    raw_rows = None
    for name in ORDER_SOURCES:
        n = read_raw_table(spark, root, name).where(F.col("_batch_id") == batch_id).agg(
            F.count(F.lit(1)).alias("raw_rows")).select(F.lit(name).alias("table_name"), "raw_rows")
        raw_rows = n if raw_rows is None else raw_rows.unionByName(n)
    audits = read_audit(spark, root).where(F.col("batch_id") == batch_id).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("audit_rows"))
    return raw_rows.join(first, "table_name").join(audits, "table_name").select(
        "table_name", "raw_rows", "first_rows", "audit_rows")


def _raw_store(spark: SparkSession, root: str):
    from marketlake.sources.tables import RawTables
    return RawTables.from_raw_store(spark, root)


def order_line_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the purchase months, update the stored fact, load the rest, update again.

    Returns the whole stored fact after the second run.
    """
    import datetime as dt
    from marketlake.plans.incremental import update_line_fact
    from marketlake.sources.loader import load_batches, month_windows, read_audit, refresh_lookups
    lo, hi = purchase_span(spark, data_dir)
    windows = month_windows(lo, hi + dt.timedelta(seconds=1))
    landed = landed_sources(spark, data_dir)
    work = new_work_dir(spark, "incremental")
    raw_root, fact_root = f"{work}/raw", f"{work}/fact"
    refresh_lookups(spark, landed, raw_root)
    half = len(windows) // 2
    result = None
    for part in (windows[:half], windows[half:]):
        load_batches(spark, landed, raw_root, part)
        result = update_line_fact(spark, _raw_store(spark, raw_root), read_audit(spark, raw_root), fact_root)
    return result


def incremental_full_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month loads with an incremental fact update after each, against one full rebuild."""
    import datetime as dt
    from marketlake.plans.incremental import fact_differences, full_line_fact, update_line_fact
    from marketlake.sources.loader import load_batches, month_windows, read_audit, refresh_lookups, split_by_window
    lo, hi = purchase_span(spark, data_dir)
    landed = landed_sources(spark, data_dir)
    work = new_work_dir(spark, "equivalence")
    raw_root, fact_root = f"{work}/raw", f"{work}/fact"
    refresh_lookups(spark, landed, raw_root)
    incremental, windows = None, month_windows(lo, hi + dt.timedelta(seconds=1))
    monthly = split_by_window(spark, landed, f"{work}/landed", windows)
    for window in windows:
        load_batches(spark, monthly[window[0]], raw_root, [window])
        incremental = update_line_fact(spark, _raw_store(spark, raw_root), read_audit(spark, raw_root), fact_root)
    return fact_differences(incremental, full_line_fact(spark, _raw_store(spark, raw_root)))


# -- scheduled runs ---------------------------------------------------------------

def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and publish every model from the landed tables; one row per model, blocked ones with the reason."""
    from marketlake.plans.runs import build_warehouse
    return build_warehouse(spark, warehouse(spark, data_dir), new_work_dir(spark, "warehouse"))[0]


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly schedule for the last purchase month, on top of the earlier months' history.

    Earlier months are backfilled first (with the line fact updated after the
    backfill), then the month's run: header check and checksums, lookup
    refresh, batch load, incremental line-fact update, full model build with
    the test suite, and the quality report. Returns one row per step result:
    ``step``, ``name``, ``value``, ``status``.
    """
    import datetime as dt

    from marketlake.plans.incremental import update_line_fact
    from marketlake.plans.runs import build_warehouse, month_bounds
    from marketlake.sources.loader import backfill_monthly, load_interval, read_audit, refresh_lookups

    lo, hi = purchase_span(spark, data_dir)
    start, end = month_bounds(hi.date())
    work = new_work_dir(spark, "monthly")
    raw_root, fact_root = f"{work}/raw", f"{work}/fact"
    landed = landed_sources(spark, data_dir)
    if lo < start:
        refresh_lookups(spark, landed, raw_root)
        backfill_monthly(spark, landed, raw_root, lo, start)
        update_line_fact(spark, _raw_store(spark, raw_root), read_audit(spark, raw_root), fact_root)

    refreshed = refresh_lookups(spark, landed, raw_root).select(
        F.lit("lookup_refresh").alias("step"), F.col("table_name").alias("name"),
        F.col("rows_loaded").alias("value"), F.lit("refreshed").alias("status"))
    loaded = load_interval(spark, landed, raw_root, start, end).select(
        F.lit("batch_load").alias("step"), F.col("table_name").alias("name"),
        F.col("rows_loaded").alias("value"), F.col("batch_id").alias("status"))
    fact = update_line_fact(spark, _raw_store(spark, raw_root), read_audit(spark, raw_root), fact_root)
    fact_rows = fact.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("line_fact").alias("step"), F.lit("order_line_fact").alias("name"), "value",
        F.lit("updated").alias("status"))
    w = Warehouse(spark, _raw_store(spark, raw_root))
    models, tested = build_warehouse(spark, w, f"{work}/warehouse")
    built = models.select(
        F.lit("model_build").alias("step"), F.col("model").alias("name"), F.col("row_count").alias("value"),
        F.when(F.col("published"), "published").otherwise("blocked").alias("status"))
    tests = tested.select(
        F.lit("data_test").alias("step"),
        F.concat_ws(":", "test", "model", "column_name").alias("name"),
        F.col("failing_rows").alias("value"), "status")
    report = quality.quality_report(quality.quality_summary(w.quality_issues, dt.datetime.now(dt.timezone.utc)),
                                    w.order_line_fact).select(
        F.lit("quality").alias("step"), F.col("rule").alias("name"), F.col("failing_rows").alias("value"),
        F.lit("flagged").alias("status"))
    out = refreshed.unionByName(loaded).unionByName(fact_rows).unionByName(built).unionByName(tests) \
        .unionByName(report)
    return spark.createDataFrame(out.collect(), out.schema)
