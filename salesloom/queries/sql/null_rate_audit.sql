SELECT sheet_id, column_name, count(*) AS row_count, count(*) - count(amount) AS null_rows,
       round_even(10000 * null_rows / row_count, 0) / 100 AS null_pct,
       null_pct > 5 AS flagged
FROM weekly_facts
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (cost, quantity, revenue, unit_cost, unit_price))
GROUP BY column_name, ROLLUP (sheet_id)
