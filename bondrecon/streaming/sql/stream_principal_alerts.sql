SELECT instrument_id, principal_amount, notional_outstanding, min(received_at) AS first_received_at
FROM ${principal_pairs}
WHERE differs
GROUP BY ALL
