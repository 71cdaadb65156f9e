-- Starting points for all definitions; DuckDB evaluates only those that a statement uses.
-- Columns ending in _c are whole hundredths. A quotient of whole numbers hits a half exactly, so
-- round() and round_even() can be trusted on it.
WITH facts AS (
    SELECT *,
           (100 * revenue)::BIGINT AS revenue_c,
           (100 * cost)::BIGINT AS cost_c,
           (100 * quantity)::BIGINT AS quantity_c,
           (100 * unit_price)::BIGINT AS unit_price_c,
           (100 * unit_cost)::BIGINT AS unit_cost_c,
           revenue_c - cost_c AS profit_c,
           year(week_start_date)::INT AS sale_year,
           quarter(week_start_date)::INT AS sale_quarter,
           month(week_start_date)::INT AS sale_month,
           monthname(week_start_date) AS month_name,
           strftime(week_start_date, '%Y-%m') AS year_month,
           CASE WHEN customer_age BETWEEN 1 AND 120
                THEN ['17-24', '25-34', '35-44', '45-54', '55-64', '65+']
                     [least(greatest((customer_age - 5) // 10, 1), 6)] END AS age_band,
           state IS NULL AS no_state,
           coalesce(state IN ('Chicago', 'Miami'), false) AS city_as_state,
           coalesce(revenue <= 0, true) AS no_revenue,
           coalesce(NOT listed, true) AS out_of_scope,
           no_state OR city_as_state OR no_revenue OR out_of_scope AS excluded,
           no_state OR city_as_state OR coalesce(revenue = 0, false)
               OR (out_of_scope AND sub_category IS NOT NULL) AS audited,
           ['Excluded: no state', 'Excluded: city as state', 'Flagged: zero revenue',
            'Excluded: sub-category not in scope']
               [list_position([no_state, city_as_state, revenue = 0, audited], true)]
               AS exclusion_reason,
           if(city_as_state, 'City Filed as State', 'Clean') AS geo_flag,
           if(no_state, 'No State', 'Has State') AS state_flag
    FROM (SELECT *, sub_category IN (FROM allowed_sub_categories) AS listed FROM weekly_facts)
),
clean AS (FROM facts WHERE NOT excluded),
derived_facts AS (
    SELECT sheet_id, customer_gender, customer_age, product_category, sub_category, state, country,
           week_start_date, cost, quantity, revenue, unit_cost, unit_price,
           sale_year, sale_quarter, sale_month, month_name, year_month,
           week(week_start_date)::INT AS week_num,
           revenue - cost AS gross_profit,
           round_even(10000 * profit_c / nullif(revenue_c, 0), 0) / 100 + 0 AS margin_pct,
           age_band, geo_flag, state_flag, excluded
    FROM facts
),
months AS (
    SELECT year_month, sale_year, sale_quarter, sale_month, month_name,
           sum(revenue_c) AS y_c, sum(revenue_c) / 100 AS y,
           sum(profit_c) AS month_profit_c, sum(quantity_c) AS month_quantity_c,
           row_number() OVER (ORDER BY year_month)::INT AS x
    FROM clean
    GROUP BY 1, 2, 3, 4, 5
),
country_months AS (
    SELECT *, row_number() OVER (PARTITION BY series_level, country ORDER BY year_month) AS x
    FROM (SELECT 'country' AS series_level, country, year_month, sum(revenue_c) / 100 AS y
          FROM clean GROUP BY ALL
          UNION ALL
          SELECT 'all', NULL, year_month, y FROM months)
),
cohort_products AS (
    SELECT *, sum(earned) OVER (PARTITION BY age_band, customer_gender) AS cohort_earned,
           sum(earned) OVER product AS product_earned, sum(kept) OVER product AS product_kept,
           sum(earned) OVER () AS all_earned, sum(kept) OVER () AS all_kept
    FROM (SELECT age_band, customer_gender, sub_category,
                 sum(revenue_c) AS earned, sum(profit_c) AS kept
          FROM (SELECT age_band, customer_gender, sub_category, revenue_c, profit_c FROM clean
                UNION ALL
                SELECT *, unnest((SELECT list(DISTINCT sub_category) FROM clean)), 0, 0
                FROM (SELECT DISTINCT age_band, customer_gender FROM clean))
          GROUP BY ALL)
    WINDOW product AS (PARTITION BY sub_category)
),
winning_revisions AS (
    FROM fact_revisions
    QUALIFY row_number() OVER (
        PARTITION BY sheet_id, customer_gender, customer_age, product_category, sub_category,
                     state, country, week_start_date
        ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised_facts AS (
    SELECT * EXCLUDE (loaded_at)
    FROM weekly_facts f
    ANTI JOIN winning_revisions r
        ON f.sheet_id = r.sheet_id AND f.week_start_date = r.week_start_date
       AND f.customer_gender IS NOT DISTINCT FROM r.customer_gender
       AND f.customer_age IS NOT DISTINCT FROM r.customer_age
       AND f.product_category IS NOT DISTINCT FROM r.product_category
       AND f.sub_category IS NOT DISTINCT FROM r.sub_category
       AND f.state IS NOT DISTINCT FROM r.state
       AND f.country IS NOT DISTINCT FROM r.country
    UNION ALL BY NAME
    SELECT * EXCLUDE (withdrawn, revised_at) FROM winning_revisions WHERE NOT withdrawn
),
revised_clean AS (
    FROM revised_facts
    WHERE revenue > 0 AND state NOT IN ('Chicago', 'Miami')
      AND sub_category IN (FROM allowed_sub_categories)
),
cells AS (
    SELECT *,
           strptime(week_raw, 'w_%Y_%m_%d')::DATE AS week_start_date,
           regexp_full_match(lower(trim(cell_text, ' ')),
                             '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)') AS is_number,
           (measure_name || customer_gender || customer_age || product_category || sub_category
               || country) IS NOT NULL AS keyed
    FROM sheet_rows UNPIVOT (cell_text FOR week_raw IN (COLUMNS('^w_')))
)
