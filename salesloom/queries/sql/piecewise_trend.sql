SELECT year_month, x AS month_index, if(year_month < '2015-08', 'before', 'after') AS regime,
       y AS monthly_revenue,
       if(count(*) OVER side = 1, 0, regr_slope(y, x) OVER side) AS slope,
       avg(y) OVER side - slope * avg(x) OVER side AS intercept,
       intercept + slope * x AS predicted_revenue,
       y - predicted_revenue AS residual
FROM months WINDOW side AS (PARTITION BY year_month < '2015-08')
