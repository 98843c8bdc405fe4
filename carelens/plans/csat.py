"""Satisfaction surveys: the survey-attribute report and daily survey counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity, split_attributes
from carelens.operators import distinct_flag_counts, latest_per_key
from carelens.plans.sessions import with_reasons
from carelens.sources import ReportStore, Tables
from carelens.window import CSAT_ATTRIBUTES_WINDOW, REPORT_WINDOW, DateWindow

CSAT_ATTRIBUTE_KEYS = ["created_date", "session_id", "response_id", "country", "survey_type", "csat",
                       "CCR1", "CCR2", "CCR3", "atributo", "comment"]
CSAT_COUNTERS = ["csat_response_ac", "csat_response_ssf", "csat_positive_response_ac", "csat_positive_response_ssf"]
CSAT_ATTRIBUTES_COLUMNS = CSAT_ATTRIBUTE_KEYS + ["atributo_individual"] + CSAT_COUNTERS


def customer_responses(responses: DataFrame, window: DateWindow) -> DataFrame:
    return responses.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.contains("created_date"))


def build_csat_attributes(responses: DataFrame, contact_reasons: DataFrame, window: DateWindow) -> DataFrame:
    """Customer survey responses with their attribute list and four 0/1 counters.

    The response id is a grouping key, so each counter is 1 when the response
    meets its condition and 0 otherwise, and exact repeats collapse.  The
    attribute list is a function of the attribute text, so the grouping runs on
    the text and the list is split after the aggregation.
    """
    r = with_reasons(customer_responses(responses, window), contact_reasons, "global_ccr_code")
    keyed = r.select(
        "created_date", "session_id", "response_id",
        country_from_entity("global_entity_id").alias("country"), "survey_type", "csat",
        F.col("contact_reason_l1").alias("CCR1"), F.col("contact_reason_l2").alias("CCR2"),
        F.col("contact_reason_l3").alias("CCR3"), F.col("qneutral").alias("atributo"),
        F.col("qcomment").alias("comment"))
    conds = rules.csat_conditions(with_overall=False)
    has_id = F.col("response_id").isNotNull()
    agg = keyed.groupBy(*CSAT_ATTRIBUTE_KEYS).agg(
        *[F.max(F.when(has_id & cond, 1).otherwise(0)).cast("long").alias(name) for name, cond in conds.items()])
    return agg.select(*CSAT_ATTRIBUTE_KEYS, split_attributes("atributo").alias("atributo_individual"),
                      *CSAT_COUNTERS)


def csat_attributes_frame(spark: SparkSession, base_dir: str, window: DateWindow = CSAT_ATTRIBUTES_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_csat_attributes(t.read("csat_responses"), t.read("contact_reasons"), window)


def csat_attributes(spark: SparkSession, base_dir: str, window: DateWindow = CSAT_ATTRIBUTES_WINDOW,
                    store: ReportStore | None = None) -> DataFrame:
    """Rebuild the survey-attribute table, clustered by reason, and return its content."""
    store = store or ReportStore.for_inputs(spark, base_dir)
    commit = store.publish("csat_attributes", csat_attributes_frame(spark, base_dir, window),
                           partition_col="created_date", sort_cols=["CCR1", "CCR2", "CCR3"])
    return store.read_run(commit).select(*CSAT_ATTRIBUTES_COLUMNS)


def daily_counts(responses: DataFrame, group_cols) -> DataFrame:
    """Valid, positive and positive-and-valid distinct responses per group."""
    counted = distinct_flag_counts(
        responses, group_cols, "response_id",
        {"valid": rules.csat_valid(), "positive": rules.csat_positive(),
         "positive_valid": rules.csat_valid() & rules.csat_positive()})
    return counted.select(*group_cols, "valid", "positive", "positive_valid")


def csat_daily_counts(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    r = customer_responses(Tables(spark, base_dir).read("csat_responses"), window).withColumn(
        "country", country_from_entity("global_entity_id"))
    counted = daily_counts(r, ["created_date", "country", "survey_type"])
    return counted.withColumn("csat_share", F.try_divide(F.col("positive_valid"), F.col("valid")))


def csat_attribute_frequency(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """How many responses name each individual attribute, per day and survey type.

    Pieces are trimmed and empty ones ignored; counting distinct response ids
    makes exact repeats and an attribute named twice count once.
    """
    r = customer_responses(Tables(spark, base_dir).read("csat_responses"), window)
    pieces = (r.select("created_date", "survey_type", "response_id", "csat",
                       F.explode(split_attributes("qneutral")).alias("piece"))
              .withColumn("attribute", F.trim("piece"))
              .where(F.length("attribute") > 0))
    counted = distinct_flag_counts(
        pieces, ["created_date", "survey_type", "attribute"], "response_id",
        {"positive": rules.csat_positive(), "valid": rules.csat_valid()}, distinct_name="responses")
    return counted.select("created_date", "survey_type", "attribute", "responses", "positive", "valid")


def queue_band(seconds: Column) -> Column:
    """Waiting time in seconds as one of four labelled bands; NULL stays NULL."""
    return (F.when(seconds < 30, "1. under 30").when(seconds < 60, "2. 30 to 59")
            .when(seconds < 120, "3. 60 to 119").when(seconds.isNotNull(), "4. 120 and over"))


def build_csat_by_queue(responses: DataFrame, survey_contacts: DataFrame, agent_metrics: DataFrame,
                        window: DateWindow) -> DataFrame:
    """Satisfaction after a contact, by the agent's line of business and the time in the queue.

    A contact's latest customer-service row counts; among equal times the one with
    the longest queue, then the last line of business.  Surveys of contacts
    without such a row form the group of two NULLs.
    """
    agents = latest_per_key(agent_metrics.where(F.col("service") == F.lit(rules.CUSTOMER)),
                            ["contact_id"], ["created_at_Mvd", "queue_time", "lob"], carry=[])
    asked = survey_contacts.where(F.col("contact_id").isNotNull()).distinct()
    answers = (customer_responses(responses, window).select("response_id", "csat")
               .join(asked, "response_id").join(agents, "contact_id", "left")
               .withColumn("queue_band", queue_band(F.col("queue_time"))))
    counted = daily_counts(answers, ["lob", "queue_band"])
    return counted.select("lob", "queue_band", "valid", "positive_valid",
                          F.try_divide("positive_valid", "valid").alias("csat_share"))


def csat_by_queue(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_csat_by_queue(t.read("csat_responses"), t.read("survey_contacts"), t.read("agent_metrics"), window)
