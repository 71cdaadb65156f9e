SELECT country, state, population, coalesce(sold, 0) AS total_revenue,
       if(population > 0, total_revenue / population, NULL) AS revenue_per_head,
       if(population > 0,
          sum(coalesce(sold, 0)) FILTER (population > 0) OVER (PARTITION BY country)
              / sum(population) FILTER (population > 0) OVER (PARTITION BY country),
          NULL) AS country_per_head,
       population * country_per_head - total_revenue AS revenue_headroom
FROM (SELECT country, state, sum(revenue_c) / 100 AS sold FROM clean GROUP BY ALL)
FULL JOIN state_populations USING (country, state)
