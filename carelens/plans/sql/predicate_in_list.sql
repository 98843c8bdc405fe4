-- Failure rows tested against literal lists.
SELECT order_id, cancel_tool, rejected_pdt_state,
       cancel_tool IN ('HC_DEEPLINK_AUTOCANCELLATION', 'HC_AUTOCANCELLATION') AS help_center_autocancel,
       rejected_pdt_state NOT IN ('3.Late', '4.Late more than 10') AS not_late
FROM order_failures WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
