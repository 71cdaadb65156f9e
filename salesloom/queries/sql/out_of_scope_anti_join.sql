FROM weekly_facts ANTI JOIN allowed_sub_categories USING (sub_category)
WHERE sub_category IS NOT NULL
