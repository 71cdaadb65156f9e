SELECT ['all', 'year', 'quarter', 'month'][time_depth] AS time_level,
       ['all', 'country', 'state'][geo_depth] AS geo_level,
       if(time_depth > 1, sale_year, NULL) AS sale_year,
       if(time_depth > 2, sale_quarter, NULL) AS sale_quarter,
       if(time_depth > 3, sale_month, NULL) AS sale_month,
       if(geo_depth > 1, country, NULL) AS country,
       if(geo_depth > 2, state, NULL) AS state,
       count(*) AS row_count,
       sum(revenue_c) / 100 AS total_revenue,
       sum(profit_c) / 100 AS total_gross_profit,
       100 * sum(profit_c) / sum(revenue_c) AS margin_pct
FROM (SELECT *, unnest([1, 2, 3]) AS geo_depth
      FROM (SELECT *, unnest([1, 2, 3, 4]) AS time_depth FROM clean))
GROUP BY ALL
