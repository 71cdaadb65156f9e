SELECT sub_category, count(sheet_id) AS clean_rows
FROM allowed_sub_categories LEFT JOIN clean USING (sub_category) GROUP BY 1
