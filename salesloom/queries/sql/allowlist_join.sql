FROM weekly_facts SEMI JOIN allowed_sub_categories USING (sub_category)
