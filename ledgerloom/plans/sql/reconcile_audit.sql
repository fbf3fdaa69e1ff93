SELECT audit_id, rule FROM (
    SELECT audit_id, 'counts_non_negative' AS rule, NOT (input_count >= 0 AND output_count >= 0 AND rejected_count >= 0) AS broken FROM audit_history
    UNION ALL SELECT audit_id, 'counts_balance', NOT (output_count + rejected_count <= input_count) FROM audit_history
    UNION ALL SELECT audit_id, 'status_known', NOT (status IN ('SUCCESS', 'FAILED', 'PARTIAL')) FROM audit_history)
WHERE broken
