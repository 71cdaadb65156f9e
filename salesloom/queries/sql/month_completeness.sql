SELECT country, year_month,
       count(DISTINCT week_start_date)::INT AS weeks_reported,
       len([d FOR d IN generate_series((year_month || '-01')::DATE,
                                       last_day((year_month || '-01')::DATE), INTERVAL 1 DAY)
            IF dayname(d) = 'Sunday'])::INT AS weeks_expected,
       weeks_reported < weeks_expected AS is_partial,
       sum(revenue_c) / 100 AS monthly_revenue,
       monthly_revenue * if(is_partial, weeks_expected / weeks_reported, 1) AS run_rate_revenue
FROM clean GROUP BY 1, 2
