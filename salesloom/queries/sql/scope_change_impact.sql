WITH products AS (
    SELECT sub_category, sub_category IN (FROM allowed_sub_categories) AS in_scope,
           count(revenue_c) AS eligible_rows,
           coalesce(sum(revenue_c), 0) AS earned_c, coalesce(sum(profit_c), 0) AS kept_c
    FROM (SELECT sub_category FROM weekly_facts UNION FROM allowed_sub_categories)
    LEFT JOIN (FROM facts WHERE NOT (no_state OR city_as_state OR no_revenue)) USING (sub_category)
    WHERE sub_category IS NOT NULL
    GROUP BY sub_category
)
SELECT sub_category, in_scope, eligible_rows, earned_c / 100 AS eligible_revenue,
       (SELECT coalesce(sum(o.earned_c), 0) / 100 FROM products o
        WHERE o.in_scope != (o.sub_category = p.sub_category)) AS revenue_if_flipped,
       (SELECT 100 * sum(o.kept_c) / nullif(sum(o.earned_c), 0) FROM products o
        WHERE o.in_scope != (o.sub_category = p.sub_category)) AS margin_pct_if_flipped
FROM products p
