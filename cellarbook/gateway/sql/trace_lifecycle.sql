-- One summary per trace.
SELECT trace_id,
       count(*) FILTER (message_type = 'ORDER') AS n_orders,
       count(*) FILTER (message_type = 'RESULT') AS n_results,
       count(*) FILTER (message_type = 'TRANSACTION') AS n_transactions,
       count(*) FILTER (message_type = 'RESPONSE') AS n_responses,
       min(ts) AS first_time,
       max(ts) AS last_time,
       (list(details ORDER BY ts DESC NULLS LAST, details DESC NULLS LAST) FILTER (message_type = 'RESULT'))[1]
           AS last_result,
       CASE WHEN n_orders > 0 AND n_transactions > 0 THEN 'confirmed'
            WHEN n_orders > 0 THEN 'unconfirmed'
            WHEN n_transactions > 0 THEN 'orphan'
            ELSE 'other'
       END AS status
FROM log_messages
WHERE trace_id IS NOT NULL
GROUP BY trace_id
