"""Declared schemas of the raw inputs.

Reading with a declared schema keeps the jobs independent of schema inference
and fails fast when an upstream table changes type.  ``timestamp`` columns hold
instants (UTC); ``timestamp_ntz`` columns hold local wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DB = T.StringType(), T.LongType(), T.DateType(), T.BooleanType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


ORDER_FACTS = _schema(
    ("order_id", L), ("registered_date", D), ("registered_at", NTZ), ("registered_at_utc", TS),
    ("country", _schema(("country_code", S), ("country_name_en", S))),
    ("business_type", _schema(("business_type_name", S))),
    ("business_type_id", L), ("restaurant", _schema(("id", L))),
    ("order_status", S), ("delivery_type", S), ("is_online_payment", B),
    ("is_take_out", L), ("with_logistics", B),
)

PARTNERS = _schema(("partner_id", L), ("partner_name", S), ("country_code", S), ("is_darkstore", B))

ORDER_FAILURES = _schema(
    ("order_id", S), ("registered_date", D), ("rejected_at", NTZ), ("reject_reason", S),
    ("fr_owner", S), ("accionador_level1", S), ("accionador_level2", S), ("cancel_tool", S),
    ("autocancellation", B), ("vendor_accepted_before_reject", B),
    ("cancel_moment_customer_facing", S), ("rejected_pdt_state", S), ("minutes_to_cancel", L),
    ("rider_status", S), ("customer_request_cancel", B),
)

DELIVERY_NOTIFICATIONS = _schema(
    ("command_id", S),
    ("content", _schema(("order_id", S), ("customer_notification_type", S))),
    ("timestamp", TS),
)

CONTACT_REASONS = _schema(
    ("global_cr_code", S), ("contact_category", S), ("contact_reason_l1", S),
    ("contact_reason_l2", S), ("contact_reason_l3", S),
)

HELP_SESSIONS = _schema(
    ("session_id", S), ("created_at", TS), ("created_date", D), ("global_entity_id", S),
    ("stakeholder", S), ("last_leaf_ccr", S), ("order_id", S), ("first_contact_id", S),
    ("device_type", S), ("first_order_status", S), ("last_order_status", S),
    ("time_between_order_and_session_sec", L), ("session_type", S),
    ("session_segmentation_l1", S), ("session_segmentation_l2", S),
    ("session_experience_l1", S), ("session_experience_l2", S),
)

SESSION_DETAILS = _schema(("session_id", S), ("created_date", D), ("csat_trigger", L), ("template", S))

CSAT_RESPONSES = _schema(
    ("response_id", S), ("session_id", S), ("order_id", S), ("created_date", D),
    ("global_entity_id", S), ("stakeholder", S), ("survey_type", S), ("csat", L),
    ("global_ccr_code", S), ("qneutral", S), ("qcomment", S),
)

CONTACTS = _schema(
    ("contact_id", S), ("order_id", S), ("created_date", D), ("creation_timestamp", TS),
    ("resolution_timestamp", TS), ("global_entity_id", S), ("stakeholder", S),
    ("contact_resolution_skill", S), ("case_origin", S), ("contact_reason_l1", S),
    ("contact_reason_l2", S), ("contact_reason_l3", S), ("local_contact_reason", S),
    ("handling_time_secs", L), ("first_reply_time_secs", L), ("is_preorder", B),
    ("stakeholder_entry_point", S),
)

AGENT_METRICS = _schema(
    ("contact_id", S), ("created_at_Mvd", NTZ), ("created_date_Mvd", D), ("service", S),
    ("lob", S), ("payment_method", S), ("queue_time", L), ("avg_r_time", DB),
    ("is_sla30_fa_ind", L), ("is_fcr_ind", L), ("is_transf_chat_ind", L), ("ga_ind", L),
    ("sat_comment", S),
)

RESOLUTIONS = _schema(("ticket_id", S), ("partition_date", D), ("is_fcr", L), ("ranking_recontact", L))

NAVIGATION_STEPS = _schema(
    ("session_id", S), ("page_id", S), ("stakeholder", S), ("contact_reason_level_3", S),
    ("created_date", D),
    ("contacts_created", T.ArrayType(_schema(("contact_id", S)), True)),
)

SURVEY_CONTACTS = _schema(("response_id", S), ("contact_id", S))

ORDER_CONTEXT = _schema(
    ("order_id", L), ("customer_id", L), ("partner_open_orders", L), ("distance_m", L),
    ("promised_minutes", L), ("basket_items", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_facts": ORDER_FACTS,
    "partners": PARTNERS,
    "order_failures": ORDER_FAILURES,
    "delivery_notifications": DELIVERY_NOTIFICATIONS,
    "contact_reasons": CONTACT_REASONS,
    "help_sessions": HELP_SESSIONS,
    "session_details": SESSION_DETAILS,
    "csat_responses": CSAT_RESPONSES,
    "contacts": CONTACTS,
    "agent_metrics": AGENT_METRICS,
    "resolutions": RESOLUTIONS,
    "navigation_steps": NAVIGATION_STEPS,
    "survey_contacts": SURVEY_CONTACTS,
    "order_context": ORDER_CONTEXT,
}
