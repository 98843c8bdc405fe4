"""The library's queries by name, for the tests."""

from carelens import streaming
from carelens.plans import audits, blocks, causes, contacts, csat, customers, failures, forecast, journeys
from carelens.plans import monitoring, orders, overall, risk, sessions, stretches

QUERIES = {
    "session_level": sessions.session_level,
    "contact_performance": contacts.contact_performance,
    "csat_attributes": csat.csat_attributes,
    "fail_rate": failures.fail_rate,
    "fail_rate_periods": failures.fail_rate_periods,
    "overall_performance": overall.overall_performance,
    "order_care_history": customers.order_care_history,
    "reorder_after_rejection": customers.reorder_after_rejection,
    "contact_volume_forecast": forecast.contact_volume_forecast,
    "care_kpi_alerts": monitoring.care_kpi_alerts,
    "report_reconciliation": monitoring.report_reconciliation,
    "csat_by_queue": csat.csat_by_queue,
    "contact_triggers": causes.contact_triggers,
    "fail_rate_change_drivers": causes.fail_rate_change_drivers,
    "open_contacts_peak": stretches.open_contacts_peak,
    "partner_outages": stretches.partner_outages,
    "overall_orders": overall.overall_orders,
    "overall_sessions": overall.overall_sessions,
    "overall_csat": overall.overall_csat,
    "overall_contacts": overall.overall_contacts,
    "orders_with_partner": orders.orders_with_partner,
    "order_delivery_class": orders.order_delivery_class,
    "order_status_daily": orders.order_status_daily,
    "daily_fail_rate_by_country": orders.daily_fail_rate_by_country,
    "fail_rate_by_period": orders.fail_rate_by_period,
    "darkstore_order_share": orders.darkstore_order_share,
    "top_failing_partners": orders.top_failing_partners,
    "rider_status_label": failures.rider_status_label,
    "cancel_time_bucket": failures.cancel_time_bucket,
    "customer_cancellation_type": failures.customer_cancellation_type,
    "latest_failure_per_order": failures.latest_failure_per_order,
    "latest_failure_by_registered_date": failures.latest_failure_by_registered_date,
    "earliest_notification_per_order": failures.earliest_notification_per_order,
    "customer_issue_flag": failures.customer_issue_flag,
    "customer_issue_daily": failures.customer_issue_daily,
    "cancellation_type_daily": failures.cancellation_type_daily,
    "rider_status_daily": failures.rider_status_daily,
    "failure_counters_daily": failures.failure_counters_daily,
    "late_failure_arrivals": failures.late_failure_arrivals,
    "order_id_parse_quarantine": failures.order_id_parse_quarantine,
    "period_order_totals": failures.period_order_totals,
    "latest_agent_metric_per_contact": contacts.latest_agent_metric_per_contact,
    "fcr_flags": contacts.fcr_flags,
    "rejected_during_contact": contacts.rejected_during_contact,
    "recontact_rate": contacts.recontact_rate,
    "contact_handling_times": contacts.contact_handling_times,
    "agent_kpis_daily": contacts.agent_kpis_daily,
    "contacts_by_hour": contacts.contacts_by_hour,
    "orders_with_repeat_contacts": contacts.orders_with_repeat_contacts,
    "contact_time_percentiles": contacts.contact_time_percentiles,
    "top_contact_reasons": contacts.top_contact_reasons,
    "contacts_per_order": contacts.contacts_per_order,
    "navigation_contacts_unnest": contacts.navigation_contacts_unnest,
    "reason_retyping": contacts.reason_retyping,
    "reason_pair_weekly": contacts.reason_pair_weekly,
    "partner_fail_rate_daily": orders.partner_fail_rate_daily,
    "session_contact_funnel": sessions.session_contact_funnel,
    "approx_distinct_sessions": sessions.approx_distinct_sessions,
    "csat_daily_counts": csat.csat_daily_counts,
    "csat_attribute_frequency": csat.csat_attribute_frequency,
    "duplicate_row_audit": audits.duplicate_row_audit,
    "order_key_match_audit": audits.order_key_match_audit,
    "reason_code_coverage": audits.reason_code_coverage,
    "notification_stream_latest": streaming.notification_stream_latest,
    "failure_stream_counts": streaming.failure_stream_counts,
    "session_stream_hourly": streaming.session_stream_hourly,
    "csat_stream_daily": streaming.csat_stream_daily,
    "issue_journey_components": journeys.issue_journey_components,
    "recontact_chains": journeys.recontact_chains,
    "rejection_risk_model": risk.rejection_risk_model,
    "scan_table": blocks.scan_table,
    "scan_derived_table": blocks.scan_derived_table,
    "date_window_params": blocks.date_window_params,
    "scan_date_range": blocks.scan_date_range,
    "scan_padded_range": blocks.scan_padded_range,
    "sink_replace_partitioned": blocks.sink_replace_partitioned,
    "sink_clustered": blocks.sink_clustered,
    "project_alias": blocks.project_alias,
    "project_star": blocks.project_star,
    "project_struct_field": blocks.project_struct_field,
    "project_constants": blocks.project_constants,
    "filter_equals": blocks.filter_equals,
    "filter_not_equals": blocks.filter_not_equals,
    "predicate_compare": blocks.predicate_compare,
    "predicate_in_list": blocks.predicate_in_list,
    "predicate_null_test": blocks.predicate_null_test,
    "join_filtered_dimension": blocks.join_filtered_dimension,
    "join_date_bounded": blocks.join_date_bounded,
    "join_nested_key": blocks.join_nested_key,
    "join_string_cast_key": blocks.join_string_cast_key,
    "join_safe_cast_key": blocks.join_safe_cast_key,
    "group_by_array": blocks.group_by_array,
    "sort_desc": blocks.sort_desc,
    "fn_right": blocks.fn_right,
    "fn_upper": blocks.fn_upper,
    "fn_split": blocks.fn_split,
    "fn_to_date": blocks.fn_to_date,
    "fn_to_datetime": blocks.fn_to_datetime,
    "fn_date_offset": blocks.fn_date_offset,
    "fn_trunc_isoweek": blocks.fn_trunc_isoweek,
    "fn_trunc_month": blocks.fn_trunc_month,
    "fn_datetime_diff": blocks.fn_datetime_diff,
    "fn_cast_string": blocks.fn_cast_string,
    "fn_safe_cast": blocks.fn_safe_cast,
    "reason_fill_null": blocks.reason_fill_null,
    "reason_replace_placeholder": blocks.reason_replace_placeholder,
    "darkstore_flag": blocks.darkstore_flag,
    "order_related_flag": blocks.order_related_flag,
    "live_contact_flag": blocks.live_contact_flag,
}
