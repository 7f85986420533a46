-- One row per dispute evidence entry; a dispute without entries keeps one row.
SELECT transaction_id, user_id, reason, status, amount, created_at, e.key AS evidence_key, e.value AS evidence_value
FROM (SELECT *, unnest(CASE WHEN evidence IS NULL OR cardinality(evidence) = 0 THEN [NULL]
                            ELSE map_entries(evidence) END) AS e FROM disputes)
