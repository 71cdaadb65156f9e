SELECT state, country, sub_category, geo_flag, state_flag,
       count(*) AS row_count, sum(revenue_c) / 100 AS revenue_affected, exclusion_reason
FROM facts WHERE audited GROUP BY ALL
