SELECT strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') || '+0000' AS ts_text, node_id, register, value, quality, scrubbed
FROM scrubbed_history
