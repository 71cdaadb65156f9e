WITH filled AS (
    SELECT country, state, year_month, sum(revenue_c) / 100 AS y
    FROM (SELECT country, state, year_month, revenue_c FROM clean
          UNION ALL
          SELECT *, unnest((SELECT list(year_month) FROM months)), 0
          FROM (SELECT DISTINCT country, state FROM clean))
    GROUP BY ALL
),
splits AS (
    SELECT country, state, year_month AS break_month,
           avg(y) OVER earlier AS mean_before, avg(y) OVER later AS mean_after,
           1 - (regr_syy(y, y) OVER earlier + regr_syy(y, y) OVER later)
               / nullif(regr_syy(y, y) OVER market, 0) AS explained_share
    FROM filled
    WINDOW market AS (PARTITION BY country, state),
           earlier AS (PARTITION BY country, state ORDER BY year_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY country, state ORDER BY year_month DESC)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3
)
FROM splits
QUALIFY row_number() OVER (PARTITION BY country, state
                           ORDER BY round(explained_share, 11) DESC, break_month) = 1
