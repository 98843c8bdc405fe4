"""Business rules of the support and fail-rate reports, as Column expressions.

Every rule is a pure ``Column -> Column`` function built from small tables of
labels and bounds, so it compiles into one generated-code expression and can be
applied to any DataFrame that has the input columns.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- reasons
NULL_LABEL = "NULL"
NO_REASON_PLACEHOLDER = "Contact without CR"
LIVE_ORDER_REASON = "Live Order Process"


def reason_fill_null(level: Column | str) -> Column:
    """A missing reason level becomes the text ``'NULL'``."""
    return F.coalesce(_c(level), F.lit(NULL_LABEL))


def reason_replace_placeholder(level: Column | str) -> Column:
    """The agent tool's placeholder becomes ``'NULL'``; a real NULL stays NULL."""
    c = _c(level)
    return F.when(c == F.lit(NO_REASON_PLACEHOLDER), F.lit(NULL_LABEL)).otherwise(c)


def order_related_flag(order_id: Column | str) -> Column:
    return F.when(_c(order_id).isNotNull(), F.lit("Order related")).otherwise(F.lit("Non order related"))


def live_contact_flag(ccr1: Column | str) -> Column:
    """``'Live Contact'`` for the live-order reason, otherwise (NULL included) not."""
    return (F.when(_c(ccr1) == F.lit(LIVE_ORDER_REASON), F.lit("Live Contact"))
            .otherwise(F.lit("Non Live Contact")))


def darkstore_flag(is_darkstore: Column | str) -> Column:
    """``'Yes'`` only for a known dark store; unknown partners and NULL flags are ``'No'``."""
    return F.when(_c(is_darkstore) == F.lit(True), F.lit("Yes")).otherwise(F.lit("No"))


# ---------------------------------------------------------------- orders
# Business types served by couriers of the platform.
COURIER_BUSINESS_TYPES = (9, 11)


def delivery_class(business_type_id: Column | str = "business_type_id",
                   is_take_out: Column | str = "is_take_out",
                   with_logistics: Column | str = "with_logistics") -> Column:
    """Delivery mode of an order; the first rule that holds wins, else NULL."""
    bt, take_out, logistics = _c(business_type_id), _c(is_take_out), _c(with_logistics)
    return (F.when(bt.isin(*COURIER_BUSINESS_TYPES), F.lit("COURIER"))
            .when(take_out == 1, F.lit("PICK_UP"))
            .when((take_out == 0) & (logistics == F.lit(True)), F.lit("OWN_DELIVERY"))
            .when((take_out == 0) & (logistics == F.lit(False)), F.lit("VENDOR_DELIVERY")))


# ---------------------------------------------------------------- failures
REJECTED = "REJECTED"

# Rider states in the order the report sorts them; the n-th state gets the
# n-th letter of the alphabet as its sort prefix ('a. pending' ... 'l. cancelled').
RIDER_STATES = (
    "pending", "scheduled", "queued", "dispatched", "courier_notified", "accepted",
    "near_pickup", "picked_up", "left_pickup", "near_dropoff", "completed", "cancelled",
)
RIDER_STATE_LABELS = {state: f"{chr(ord('a') + i)}. {state}" for i, state in enumerate(RIDER_STATES)}


def rider_status_label(rider_status: Column | str = "rider_status",
                       rejected_at: Column | str = "rejected_at") -> Column:
    """Sort-letter label of a known rider state (exact match), else NULL.

    NULL as well when the rejection time is unknown.
    """
    labels = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in RIDER_STATE_LABELS.items()))
    status = _c(rider_status)
    return F.when(status.isNotNull() & _c(rejected_at).isNotNull(), F.try_element_at(labels, status))


AFTER_DROPOFF = "6-After dropoff"
DELIVERED_BUCKET = "9. delivered"
# Upper bounds (exclusive, minutes) and labels of the cancellation-time buckets;
# minutes at or above the last bound fall in the open last bucket.
CANCEL_TIME_BOUNDS = (5, 10, 20, 30, 40, 50, 60)
CANCEL_TIME_LABELS = (
    "1. 00 to 05 min", "2. 05 to 10 min", "3. 10 to 20 min", "4. 20 to 30 min",
    "5. 30 to 40 min", "6. 40 to 50 min", "7. 50 to 60 min", "8. over 60 min",
)


def cancel_time_bucket(order_status: Column | str = "order_status",
                       cancel_moment: Column | str = "cancel_moment_customer_facing",
                       minutes_to_cancel: Column | str = "minutes_to_cancel") -> Column:
    """Minutes-to-cancel bucket of a rejected order.

    A known status other than rejected gives NULL (a NULL status is still
    binned), an after-drop-off cancellation is 'delivered', NULL minutes give
    NULL, and negative minutes fall in the first bucket.
    """
    status, moment, minutes = _c(order_status), _c(cancel_moment), _c(minutes_to_cancel)
    expr = (F.when(status.isNotNull() & (status != F.lit(REJECTED)), F.lit(None).cast("string"))
            .when(moment == F.lit(AFTER_DROPOFF), F.lit(DELIVERED_BUCKET)))
    for bound, label in zip(CANCEL_TIME_BOUNDS, CANCEL_TIME_LABELS):
        expr = expr.when(minutes < bound, F.lit(label))
    return expr.when(minutes >= CANCEL_TIME_BOUNDS[-1], F.lit(CANCEL_TIME_LABELS[-1]))


SELF_SERVICE_ACTOR = "USER SELF MANAGED"
LATE_STATES = ("3.Late", "4.Late more than 10")


def customer_cancellation_type(customer_request_cancel: Column | str = "customer_request_cancel",
                               actor: Column | str = "accionador_level2",
                               vendor_accepted: Column | str = "vendor_accepted_before_reject",
                               cancel_moment: Column | str = "cancel_moment_customer_facing",
                               delivery_state: Column | str = "rejected_pdt_state") -> Column:
    """Who cancelled a customer-requested cancellation, and at which stage.

    NULL unless the customer asked to cancel.  The label is a prefix for the
    actor (self-service or customer service) plus the stage; when any value the
    label needs is NULL the label is ``'other'``.
    """
    actor_c, accepted = _c(actor), _c(vendor_accepted)
    moment, state = _c(cancel_moment), _c(delivery_state)
    prefix = (F.when(actor_c == F.lit(SELF_SERVICE_ACTOR), F.lit("self_cancel_"))
              .when(actor_c.isNotNull(), F.lit("cs_cancel_")))
    stage = (F.when(accepted == F.lit(False), F.lit("bf_vendor_acceptance"))
             .when(accepted & (moment == F.lit(AFTER_DROPOFF)), F.lit("delivered"))
             .when(accepted & moment.isNotNull() & state.isin(*LATE_STATES), F.lit("delay"))
             .when(accepted & moment.isNotNull() & state.isNotNull(), F.lit("af_vendor_acceptance")))
    label = F.coalesce(F.concat(prefix, stage), F.lit("other"))
    return F.when(_c(customer_request_cancel) == F.lit(True), label)


# Cause conditions of the failure counters; each is combined with a rejected status.
HC_AUTOCANCEL_TOOLS = ("HC_DEEPLINK_AUTOCANCELLATION", "HC_AUTOCANCELLATION")
OM_AUTOCANCEL_TOOL = "OM_AUTOCANCELLATION"
CUSTOMER_ACTOR = "USER"
CUSTOMER_SERVICE_ACTOR = "CUSTOMER SERVICE"


FAILURE_COUNTER_NAMES = ("fail_order", "cus_fail_rate", "cus_self_fail_rate", "hc_autocancel",
                         "agent_fail_rate", "otp_fail_rate")


def failure_cause_conditions() -> dict[str, Column]:
    """Counter name to the condition a rejected row must meet to count in it."""
    rejected = F.col("order_status") == F.lit(REJECTED)
    return {
        "fail_order": rejected,
        "cus_fail_rate": rejected & (F.col("accionador_level1") == F.lit(CUSTOMER_ACTOR)),
        "cus_self_fail_rate": rejected & (F.col("accionador_level2") == F.lit(SELF_SERVICE_ACTOR)),
        "hc_autocancel": rejected & F.col("cancel_tool").isin(*HC_AUTOCANCEL_TOOLS),
        "agent_fail_rate": rejected & (F.col("accionador_level2") == F.lit(CUSTOMER_SERVICE_ACTOR)),
        "otp_fail_rate": rejected & (F.col("cancel_tool") == F.lit(OM_AUTOCANCEL_TOOL)),
    }


# ---------------------------------------------------------------- surveys
AFTER_CONTACT = "After Contact"
SELF_SERVICE = "Self Service"


def csat_valid(csat: Column | str = "csat") -> Column:
    """A score on the 1-5 scale counts as a valid response (0 included, 6 not)."""
    return _c(csat) < 6


def csat_positive(csat: Column | str = "csat") -> Column:
    """Positive has no upper bound: a 6 is positive although not valid."""
    return _c(csat) > 3


def csat_conditions(csat: Column | str = "csat", survey_type: Column | str = "survey_type",
                    with_overall: bool = True) -> dict[str, Column]:
    """Survey counter name to the condition a response must meet."""
    st = _c(survey_type)
    conds = {}
    if with_overall:
        conds["csat_positive_response_all"] = csat_positive(csat)
        conds["csat_response_all"] = csat_valid(csat)
    conds.update({
        "csat_response_ac": csat_valid(csat) & (st == F.lit(AFTER_CONTACT)),
        "csat_response_ssf": csat_valid(csat) & (st == F.lit(SELF_SERVICE)),
        "csat_positive_response_ac": csat_positive(csat) & (st == F.lit(AFTER_CONTACT)),
        "csat_positive_response_ssf": csat_positive(csat) & (st == F.lit(SELF_SERVICE)),
    })
    return conds


# ---------------------------------------------------------------- contacts
CUSTOMER = "Customer"
COURIER_BUSINESS_SKILL = "courier-business"


def recontact_flag(ranking_recontact: Column | str = "ranking_recontact") -> Column:
    """1 for a contact ranked after the first, 0 otherwise (NULL rank included)."""
    return F.when(_c(ranking_recontact) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
