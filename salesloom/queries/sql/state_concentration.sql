SELECT *, row_number() OVER largest_first::INT AS state_position,
       sum(share_pct) OVER largest_first AS cumulative_share_pct,
       sum(share_pct ** 2) OVER (PARTITION BY country) AS country_hhi
FROM (SELECT country, state, sum(revenue_c) / 100 AS total_revenue,
             100 * sum(revenue_c) / sum(sum(revenue_c)) OVER (PARTITION BY country) AS share_pct
      FROM clean GROUP BY 1, 2)
WINDOW largest_first AS (PARTITION BY country ORDER BY total_revenue DESC, state)
