SELECT sheet_id, exclusion_reason, count(*) AS row_count FROM facts WHERE audited GROUP BY ALL
