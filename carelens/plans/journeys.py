"""Customer-issue journeys: graph components and recontact chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.operators.components import connected_components
from carelens.session import checkpoint_dir
from carelens.sources import Tables
from carelens.window import REPORT_WINDOW, DateWindow

# Days without a new contact after which an order's next contact starts a new chain.
CHAIN_GAP_DAYS = 7


def normalized_order_key(text) -> F.Column:
    """Order id text trimmed, with leading zeros removed when it is all digits."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    stripped = F.regexp_replace(trimmed, r"^0+(?=[0-9])", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), stripped).otherwise(trimmed)


def _key(node_type: str, col) -> F.Column:
    return F.when(col.isNotNull(), F.concat(F.lit(node_type + ":"), col))


def journey_links(t: Tables) -> DataFrame:
    """Rows ``a, b``: which session, contact or order names which other one; either end may be NULL."""
    sessions = t.read("help_sessions")
    contacts = t.read("contacts")
    steps = t.read("navigation_steps")
    responses = t.read("csat_responses")
    pairs = [
        sessions.select(_key("session", F.col("session_id")).alias("a"),
                        _key("order", normalized_order_key("order_id")).alias("b")),
        sessions.select(_key("session", F.col("session_id")).alias("a"),
                        _key("contact", F.col("first_contact_id")).alias("b")),
        contacts.select(_key("contact", F.col("contact_id")).alias("a"),
                        _key("order", normalized_order_key("order_id")).alias("b")),
        steps.select(_key("session", F.col("session_id")).alias("a"),
                     F.explode_outer("contacts_created").alias("c"))
             .select("a", _key("contact", F.col("c.contact_id")).alias("b")),
        responses.select(_key("session", F.col("session_id")).alias("a"),
                         _key("order", normalized_order_key("order_id")).alias("b")),
    ]
    return reduce(lambda x, y: x.unionByName(y), pairs).distinct()


def journey_nodes(links: DataFrame) -> DataFrame:
    """Every id that any row names, also where the other end is NULL."""
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    return nodes.where(F.col("node").isNotNull()).distinct()


def numbered(nodes: DataFrame) -> DataFrame:
    """``node, id``: each node with a number; numbers are in the order of the nodes."""
    checkpoint_dir(nodes.sparkSession)
    return nodes.orderBy("node").select("node", F.monotonically_increasing_id().alias("id")).checkpoint()


def journeys_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, journey_id, component_size``: the smallest node of each node's component, and the component's size.

    The components are found on numbers, so that the ids' texts are shuffled a
    few times only and not in every round.
    """
    names = numbered(nodes)
    pairs = (edges.join(names.select(F.col("node").alias("a"), F.col("id").alias("from")), "a").select("from", "b")
             .join(names.select(F.col("node").alias("b"), F.col("id").alias("to")), "b")
             .select(F.col("from").alias("a"), F.col("to").alias("b")).checkpoint())
    labels = connected_components(names.select(F.col("id").alias("node")), pairs).withColumnsRenamed({"node": "id"})
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    journeys = sizes.join(names.select(F.col("id").alias("label"), F.col("node").alias("journey_id")), "label")
    return labels.join(journeys, "label").join(names, "id").select("node", "journey_id", "component_size")


def issue_journey_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session, contact or order node with its journey and the journey's size."""
    checkpoint_dir(spark)
    t = Tables(spark, base_dir)
    links = journey_links(t).checkpoint()
    edges = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return journeys_of(journey_nodes(links), edges).select(
        F.col("node").alias("node_key"), F.split(F.col("node"), ":", 2)[0].alias("node_type"),
        "journey_id", "component_size")


def chained_contacts(contacts: DataFrame, max_gap_days: int = CHAIN_GAP_DAYS) -> DataFrame:
    """Number the contacts of each order and cut them into chains.

    A chain ends when no further contact opens within ``max_gap_days`` of the one
    before.  Rows that repeat a contact count once, with its first opening and its
    last resolution; a contact without an opening time stands at the start of its
    day.  A chain with an open contact has no time to resolution yet.  All windows
    share one shuffle by order.
    """
    opened = F.coalesce("creation_timestamp", F.col("created_date").cast("timestamp"))
    one = contacts.groupBy("order_id", "contact_id").agg(
        F.min(opened).alias("contacted_at"), F.max("resolution_timestamp").alias("resolved_at"))
    in_order = Window.partitionBy("order_id").orderBy("contacted_at", "contact_id")
    waited = _hours(F.lag("contacted_at").over(in_order), F.col("contacted_at"))
    df = one.withColumn("waited", waited)
    starts = F.when(F.col("waited") <= 24 * max_gap_days, 0).otherwise(1)
    df = df.withColumn("chain", F.sum(starts).over(in_order))
    chain = Window.partitionBy("order_id", "chain")
    position = F.row_number().over(chain.orderBy("contacted_at", "contact_id"))
    settled = F.count("resolved_at").over(chain) == F.count(F.lit(1)).over(chain)
    hours = _hours(F.min("contacted_at").over(chain), F.max("resolved_at").over(chain))
    return df.select("order_id", "chain", position.alias("position"), "contact_id", "contacted_at", "resolved_at",
                     F.when(position > 1, F.col("waited")).alias("hours_since_previous"),
                     F.when(settled, hours).alias("chain_hours_to_resolution"))


def _hours(start: F.Column, end: F.Column) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def recontact_chains(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts in the recontact chains of their orders, with times between and to resolution.

    Orders are told apart by their exact id text; contacts without one belong to
    no chain.  ``marked_recontact`` tells whether the resolution records call the
    contact a recontact.
    """
    t = Tables(spark, base_dir)
    contacts = t.read("contacts").where((F.col("stakeholder") == F.lit(rules.CUSTOMER))
                                        & window.contains("created_date") & F.col("order_id").isNotNull())
    marks = (t.read("resolutions").groupBy(F.col("ticket_id").alias("contact_id"))
             .agg(F.max(F.col("ranking_recontact") > 0).alias("marked")))
    return (chained_contacts(contacts).join(marks, "contact_id", "left")
            .select("order_id", "chain", "position", "contact_id", "contacted_at", "resolved_at", "hours_since_previous",
                    "chain_hours_to_resolution", F.coalesce("marked", F.lit(False)).alias("marked_recontact")))
