SELECT sheet_id, amount_name,
       count(gap) AS checked_rows,
       count(*) - count(gap) AS skipped_rows,
       count(*) FILTER (gap > 0.01) AS mismatched_rows,
       coalesce(sum(gap) FILTER (gap > 0.01), 0)::DOUBLE AS total_gap,
       coalesce(max(gap) FILTER (gap > 0.01), 0)::DOUBLE AS max_gap
FROM (SELECT sheet_id, unnest(['revenue', 'cost']) AS amount_name,
             abs(unnest([revenue - quantity::DECIMAL(24, 2) * unit_price,
                         cost - quantity::DECIMAL(24, 2) * unit_cost])) AS gap
      FROM weekly_facts)
GROUP BY ALL
