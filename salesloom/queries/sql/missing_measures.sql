WITH expected AS (
    SELECT DISTINCT sheet_id,
           unnest(['Revenue', 'Cost', 'Quantity', 'Unit Cost', 'Unit Price']) AS measure_name
    FROM sheet_rows
)
SELECT *, (SELECT count(*) FROM sheet_rows r
           WHERE r.sheet_id = e.sheet_id AND r.measure_name = e.measure_name) AS listed_rows
FROM (FROM expected EXCEPT SELECT sheet_id, measure_name FROM cells WHERE is_number AND keyed) e
