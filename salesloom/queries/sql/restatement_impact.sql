SELECT country, strftime(week_start_date, '%Y-%m') AS year_month,
       count(before) AS rows_before, count(after) AS rows_after,
       coalesce(sum(before), 0)::DOUBLE AS revenue_before,
       coalesce(sum(after), 0)::DOUBLE AS revenue_after,
       sum(coalesce(after, -before))::DOUBLE AS revenue_change
FROM (SELECT country, week_start_date, revenue AS before FROM clean
      UNION ALL BY NAME
      SELECT country, week_start_date, revenue AS after FROM revised_clean)
GROUP BY ALL
