"""Order failures: rejection classifiers, fail-rate reports and key audits.

Failure and notification rows carry the order id as text.  The fail-rate
reports pick one failure per *raw* text first and parse it afterwards, so
``'7'`` and ``'007'`` both survive and both join order 7; this module keeps
that order of operations everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.functions.time import iso_week_start, local_date, month_start, utc_date
from carelens.operators import earliest_per_key, in_portions, latest_per_key
from carelens.plans.orders import local_orders
from carelens.sources import ReportStore, Tables
from carelens.sources.schemas import ORDER_FAILURES
from carelens.window import FAIL_RATE_PERIODS_WINDOW, FAIL_RATE_WINDOW, REPORT_WINDOW, DateWindow

FAILURE_COLUMNS = [f.name for f in ORDER_FAILURES.fields]


# ---------------------------------------------------------------- per-row rules
def rider_status_labels(failures: DataFrame) -> DataFrame:
    return failures.select("order_id", "rider_status",
                           rules.rider_status_label().alias("rider_status_at_reject"))


def rider_status_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure row with its rider state's sort-letter label."""
    return rider_status_labels(Tables(spark, base_dir).read("order_failures"))


def customer_cancellation_types(failures: DataFrame) -> DataFrame:
    return failures.select("order_id", rules.customer_cancellation_type().alias("customer_cancellation_type"))


def customer_cancellation_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure row with its customer cancellation type."""
    return customer_cancellation_types(Tables(spark, base_dir).read("order_failures"))


def parsed_failures(failures: DataFrame) -> DataFrame:
    """Failure rows whose id reads as an integer, with that id as ``order_id_num``."""
    return (failures.withColumn("order_id_num", parse_order_id("order_id"))
            .where(F.col("order_id_num").isNotNull()))


def cancel_time_buckets(orders: DataFrame, failures: DataFrame) -> DataFrame:
    f = parsed_failures(failures).select("order_id_num", "cancel_moment_customer_facing", "minutes_to_cancel")
    joined = orders.select("order_id", "order_status").join(
        f, F.col("order_id") == F.col("order_id_num"), "left")
    return joined.select("order_id", "order_status", "minutes_to_cancel",
                         rules.cancel_time_bucket().alias("created_to_reject_bk"))


def cancel_time_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row joined to its failure rows, with the cancellation-time bucket."""
    t = Tables(spark, base_dir)
    return cancel_time_buckets(t.read("order_facts"), t.read("order_failures"))


# ---------------------------------------------------------------- top-1 pickers
def latest_failures(failures: DataFrame, window: DateWindow) -> DataFrame:
    """Per raw order id text, the failure with the latest ``rejected_at``."""
    f = failures.where(window.contains("registered_date"))
    carry = [c for c in FAILURE_COLUMNS if c not in ("order_id", "rejected_at")]
    return latest_per_key(f, ["order_id"], ["rejected_at"], carry).select(*FAILURE_COLUMNS)


def latest_failure_per_order(spark: SparkSession, base_dir: str, window: DateWindow = FAIL_RATE_WINDOW) -> DataFrame:
    return latest_failures(Tables(spark, base_dir).read("order_failures"), window)


def latest_failures_by_registered_date(failures: DataFrame, window: DateWindow) -> DataFrame:
    """Per raw order id text, the failure registered last."""
    f = failures.where(window.contains("registered_date"))
    return latest_per_key(f, ["order_id"], ["registered_date"], ["rejected_at", "accionador_level2"])


def latest_failure_by_registered_date(spark: SparkSession, base_dir: str,
                                      window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return latest_failures_by_registered_date(Tables(spark, base_dir).read("order_failures"), window)


def notifications_in(notifications: DataFrame, window: DateWindow) -> DataFrame:
    return notifications.where(window.instant_in("timestamp")).select(
        F.col("content.order_id").alias("raw_order_id"),
        F.col("content.customer_notification_type").alias("customer_issue"),
        "timestamp", "command_id")


def earliest_notifications(notifications: DataFrame, window: DateWindow) -> DataFrame:
    """Per raw order id text, the earliest notification, with the parsed id."""
    n = notifications_in(notifications, window)
    first = earliest_per_key(n, ["raw_order_id"], ["timestamp"], ["customer_issue"])
    return first.select("raw_order_id", parse_order_id("raw_order_id").alias("order_id_num"),
                        "timestamp", "customer_issue")


def earliest_notification_per_order(spark: SparkSession, base_dir: str,
                                    window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return earliest_notifications(Tables(spark, base_dir).read("delivery_notifications"), window)


def latest_issue_per_order(notifications: DataFrame, window: DateWindow) -> DataFrame:
    """Per parsed order id, the type of its latest notification in the window."""
    n = notifications_in(notifications, window).withColumn("order_id_num", parse_order_id("raw_order_id"))
    n = n.where(F.col("order_id_num").isNotNull())
    return latest_per_key(n, ["order_id_num"], ["timestamp"], ["customer_issue"]).select(
        "order_id_num", "customer_issue")


def customer_issue_flags(orders: DataFrame, notifications: DataFrame, window: DateWindow) -> DataFrame:
    ids = orders.where(window.contains("registered_date")).select("order_id").distinct()
    issues = latest_issue_per_order(notifications, window)
    return (ids.join(issues, F.col("order_id") == F.col("order_id_num"), "left")
            .select("order_id", "customer_issue",
                    F.col("customer_issue").isNotNull().alias("has_customer_issue")))


def customer_issue_flag(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Per order of the window, the type of its latest customer notification."""
    t = Tables(spark, base_dir)
    return customer_issue_flags(t.read("order_facts"), t.read("delivery_notifications"), window)


# ---------------------------------------------------------------- daily reports
def customer_issue_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Distinct orders per local day and country by latest notification type."""
    t = Tables(spark, base_dir)
    o = local_orders(t.read("order_facts"), window)
    issues = latest_issue_per_order(t.read("delivery_notifications"), window)
    joined = o.join(issues, F.col("order_id") == F.col("order_id_num"), "left")
    return (joined.groupBy(local_date("registered_at").alias("order_date"),
                           F.col("country.country_code").alias("country_name"), "customer_issue")
            .agg(F.count_distinct("order_id").alias("orders")))


def _rejected_with_latest_failure(t: Tables, window: DateWindow) -> DataFrame:
    o = local_orders(t.read("order_facts"), window).where(F.col("order_status") == F.lit(rules.REJECTED))
    f = parsed_failures(latest_failures(t.read("order_failures"), window)).drop("order_id")
    return o.join(f, F.col("order_id") == F.col("order_id_num"), "left")


def cancellation_type_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Rejected orders per local day and country by customer cancellation type."""
    joined = _rejected_with_latest_failure(Tables(spark, base_dir), window)
    return (joined.groupBy(local_date("registered_at").alias("order_date"),
                           F.col("country.country_code").alias("country_name"),
                           rules.customer_cancellation_type().alias("customer_cancellation_type"))
            .agg(F.count_distinct("order_id").alias("orders")))


def rider_status_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Rejected orders per local day and country by the rider's state at rejection."""
    joined = _rejected_with_latest_failure(Tables(spark, base_dir), window)
    return (joined.groupBy(local_date("registered_at").alias("order_date"),
                           F.col("country.country_code").alias("country_name"),
                           rules.rider_status_label().alias("rider_status_at_reject"))
            .agg(F.count_distinct("order_id").alias("orders")))


def failure_counter_columns() -> list:
    return [F.count(F.when(cond, F.col("order_id"))).alias(name)
            for name, cond in rules.failure_cause_conditions().items()]


def failure_counters_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Rejected order rows per local day and country, in total and by cause.

    Every failure row of the window joins its order, so repeats multiply.
    """
    t = Tables(spark, base_dir)
    o = t.read("order_facts").where(window.contains("registered_date"))
    f = parsed_failures(t.read("order_failures").where(window.contains("registered_date"))).drop("order_id")
    joined = o.join(f, F.col("order_id") == F.col("order_id_num"), "left")
    return (joined.groupBy(local_date("registered_at").alias("order_date"),
                           F.col("country.country_code").alias("country_name"))
            .agg(*failure_counter_columns()))


def late_failure_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rows per order day by how many days after the order they were registered."""
    t = Tables(spark, base_dir)
    orders = (t.read("order_facts").select("order_id", local_date("registered_at").alias("order_date"))
              .dropDuplicates(["order_id"]))
    f = parsed_failures(t.read("order_failures")).select("order_id_num", "registered_date")
    joined = f.join(orders, F.col("order_id_num") == F.col("order_id"), "inner")
    return (joined.groupBy("order_date",
                           F.datediff("registered_date", "order_date").cast("long").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("failures")))


# ---------------------------------------------------------------- quarantine
def order_id_quarantine(failures: DataFrame, notifications: DataFrame) -> DataFrame:
    """Rows whose order id text is NULL or not a base-10 integer."""
    def bad(df: DataFrame, source: str, raw, day) -> DataFrame:
        return (df.select(F.lit(source).alias("source"), raw.alias("raw_order_id"), day.alias("event_date"))
                .where(parse_order_id("raw_order_id").isNull())
                .withColumn("reason", F.when(F.col("raw_order_id").isNull(), F.lit("null"))
                            .otherwise(F.lit("not_integer"))))
    return bad(failures, "order_failures", F.col("order_id"), F.col("registered_date")).unionByName(
        bad(notifications, "delivery_notifications", F.col("content.order_id"), utc_date("timestamp")))


def order_id_parse_quarantine(spark: SparkSession, base_dir: str, store=None) -> DataFrame:
    """Publish the quarantined rows to their own table and return that table.

    The report jobs read valid ids only (:func:`parsed_failures`), so nothing
    here changes their results; the table makes the dropped rows visible.
    """
    t = Tables(spark, base_dir)
    store = store or ReportStore.for_inputs(spark, base_dir)
    df = order_id_quarantine(t.read("order_failures"), t.read("delivery_notifications"))
    return store.read_run(store.publish("order_id_quarantine", df, partition_col="event_date", sort_cols=["source"]))


# ---------------------------------------------------------------- fail_rate
FAIL_RATE_DIMENSIONS = [
    "order_date", "country_name", "order_status", "vertical_type", "online_payment", "delivery_type",
    "reject_reason", "fr_owner", "accionador_level1", "accionador_level2", "cancel_tool",
    "autocancellation", "vendor_accepted_before_reject", "cancel_moment_customer_facing",
    "rejected_pdt_state", "minutes_to_cancel", "rider_status_at_reject", "created_to_reject_bk",
    "customer_issue", "has_customer_issue", "customer_cancellation_type",
]
FAIL_RATE_COLUMNS = FAIL_RATE_DIMENSIONS + ["total_orders"]


def fail_rate_dimensions(joined: DataFrame, status_name: str = "order_status") -> list:
    """The 21 report dimensions over orders joined to a failure and an issue."""
    return [
        local_date("registered_at").alias("order_date"),
        F.col("country.country_code").alias("country_name"),
        F.col("order_status").alias(status_name),
        F.upper(F.col("business_type.business_type_name")).alias("vertical_type"),
        F.col("is_online_payment").alias("online_payment"),
        rules.delivery_class().alias("delivery_type"),
        "reject_reason", "fr_owner", "accionador_level1", "accionador_level2", "cancel_tool",
        "autocancellation", "vendor_accepted_before_reject", "cancel_moment_customer_facing",
        "rejected_pdt_state", "minutes_to_cancel",
        rules.rider_status_label().alias("rider_status_at_reject"),
        rules.cancel_time_bucket().alias("created_to_reject_bk"),
        "customer_issue",
        F.col("customer_issue").isNotNull().alias("has_customer_issue"),
        rules.customer_cancellation_type().alias("customer_cancellation_type"),
    ]


def build_fail_rate(orders: DataFrame, failures: DataFrame, notifications: DataFrame,
                    window: DateWindow) -> DataFrame:
    """Distinct orders of every status by day, country and cancellation dimensions.

    Orders must have both their stored date and local date in the window.  The
    latest failure per raw id text and the latest notification per parsed id
    join on the integer id; both joins and the distinct count share the
    partitioning on the order id, so the orders are shuffled once.
    """
    o = in_portions(local_orders(orders, window), "order_id")
    f = parsed_failures(latest_failures(failures, window)).drop("order_id", "registered_date")
    n = latest_issue_per_order(notifications, window).withColumnRenamed("order_id_num", "issue_order_id")
    joined = (o.join(f, F.col("order_id") == F.col("order_id_num"), "left")
              .join(n, F.col("order_id") == F.col("issue_order_id"), "left"))
    dims = joined.select(*fail_rate_dimensions(joined), "order_id")
    return (dims.groupBy(*FAIL_RATE_DIMENSIONS)
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .select(*FAIL_RATE_COLUMNS))


def fail_rate_frame(spark: SparkSession, base_dir: str, window: DateWindow = FAIL_RATE_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_fail_rate(t.read("order_facts"), t.read("order_failures"),
                           t.read("delivery_notifications"), window)


FAIL_RATE_LAYOUT = {"partition_col": "order_date", "sort_cols": ["country_name", "order_status"]}


def fail_rate(spark: SparkSession, base_dir: str, window: DateWindow = FAIL_RATE_WINDOW, store=None) -> DataFrame:
    """Rebuild the fail-rate table for ``window`` and return its content."""
    store = store or ReportStore.for_inputs(spark, base_dir)
    commit = store.publish("fail_rate", fail_rate_frame(spark, base_dir, window), **FAIL_RATE_LAYOUT)
    return store.read_run(commit).select(*FAIL_RATE_COLUMNS)


# ---------------------------------------------------------------- period totals
PERIOD_TOTALS = ["o_day", "o_week", "o_month", "o_day_c", "o_week_c", "o_month_c"]


def build_period_order_totals(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Distinct orders per local day, ISO week and month, overall and per country.

    Totals cover the padded window only, so the first and last weeks and months
    are partial.  Rows of an order id are copies of each other, so an id has a
    single day and country and distinct counts add up across days: one
    aggregation per (day, code, name) gives fine counts, and the six totals are
    sums over that small table instead of six distinct counts over the orders.
    The distinct count keeps every id of its task in memory, so the orders are
    shuffled into portions first.
    """
    padded = window.padded()
    o = orders.where(padded.contains("registered_date")).select(
        "order_id", local_date("registered_at").alias("order_date"),
        F.col("country.country_code").alias("country_name"),
        F.col("country.country_name_en").alias("country_name_en"))
    fine = in_portions(o, "order_id").groupBy("order_date", "country_name", "country_name_en").agg(
        F.count_distinct("order_id").alias("n"))
    fine = fine.withColumn("week", iso_week_start("order_date")).withColumn("month", month_start("order_date"))

    def total(*part):
        return F.sum("n").over(W.partitionBy(*part)).cast("long")
    totals = fine.select(
        "order_date", "country_name",
        total("order_date").alias("o_day"), total("week").alias("o_week"), total("month").alias("o_month"),
        total("order_date", "country_name_en").alias("o_day_c"),
        total("week", "country_name_en").alias("o_week_c"),
        total("month", "country_name_en").alias("o_month_c"))
    return totals.where(window.contains("order_date")).distinct()


def period_order_totals(spark: SparkSession, base_dir: str, window: DateWindow = FAIL_RATE_PERIODS_WINDOW) -> DataFrame:
    return build_period_order_totals(Tables(spark, base_dir).read("order_facts"), window)


# ---------------------------------------------------------------- fail_rate_periods
FAIL_RATE_PERIODS_DIMENSIONS = ["status" if c == "order_status" else c for c in FAIL_RATE_DIMENSIONS]
FAILURE_COUNTERS = list(rules.FAILURE_COUNTER_NAMES)
FAIL_RATIOS = {"fr_day": "o_day", "fr_week": "o_week", "fr_month": "o_month",
               "fr_day_c": "o_day_c", "fr_week_c": "o_week_c", "fr_month_c": "o_month_c"}
FAIL_RATE_PERIODS_COLUMNS = (FAIL_RATE_PERIODS_DIMENSIONS + ["total_orders"] + FAILURE_COUNTERS
                             + ["o_day", "o_week", "o_month"] + list(FAIL_RATIOS))


def build_fail_rate_periods(orders: DataFrame, failures: DataFrame, notifications: DataFrame,
                            window: DateWindow) -> DataFrame:
    """The deprecated fail-rate table: cause counters and period fail ratios.

    Unlike :func:`build_fail_rate` it keeps every failure row of the padded
    window (repeats multiply the counters, not the distinct total) and takes
    the earliest notification per raw id text.  Fail counts are divided by the
    period totals of the row's day and country; a code seen with two country
    names gets one row per name.
    """
    padded = window.padded()
    o = in_portions(orders.where(padded.contains("registered_date")), "order_id")
    f = parsed_failures(failures.where(padded.contains("registered_date"))).drop("order_id", "registered_date")
    n = (earliest_notifications(notifications, window)
         .where(F.col("order_id_num").isNotNull())
         .select(F.col("order_id_num").alias("issue_order_id"), "customer_issue").distinct())
    joined = (o.join(f, F.col("order_id") == F.col("order_id_num"), "left")
              .join(n, F.col("order_id") == F.col("issue_order_id"), "left"))
    conds = rules.failure_cause_conditions()
    facts = (joined.select(*fail_rate_dimensions(joined, status_name="status"), "order_id",
                           *[cond.alias(f"_{name}") for name, cond in conds.items()])
             .groupBy(*FAIL_RATE_PERIODS_DIMENSIONS)
             .agg(F.count_distinct("order_id").alias("total_orders"),
                  *[F.count(F.when(F.col(f"_{name}"), F.col("order_id"))).alias(name) for name in conds]))
    totals = build_period_order_totals(orders, window)
    # One row per (day, country) and name variant.  Its exact size is known once
    # its aggregation has run, so adaptive execution broadcasts it then; a size
    # check here would run that aggregation twice.
    joined_totals = facts.join(totals, ["order_date", "country_name"], "inner")
    ratios = [F.try_divide(F.col("fail_order"), F.col(den)).alias(name) for name, den in FAIL_RATIOS.items()]
    return (joined_totals.where(window.contains("order_date"))
            .select(*FAIL_RATE_PERIODS_DIMENSIONS, "total_orders", *FAILURE_COUNTERS,
                    "o_day", "o_week", "o_month", *ratios))


def fail_rate_periods(spark: SparkSession, base_dir: str, window: DateWindow = FAIL_RATE_PERIODS_WINDOW,
                      store=None) -> DataFrame:
    """Rebuild the deprecated fail-rate-by-period table and return its content."""
    t = Tables(spark, base_dir)
    store = store or ReportStore.for_inputs(spark, base_dir)
    df = build_fail_rate_periods(t.read("order_facts"), t.read("order_failures"),
                                 t.read("delivery_notifications"), window)
    commit = store.publish("fail_rate_periods", df, partition_col="order_date", sort_cols=["country_name", "status"])
    return store.read_run(commit).select(*FAIL_RATE_PERIODS_COLUMNS)
