-- uses: stored_values
SELECT
    state, date, column_name, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    first(value ORDER BY row_id) AS old_value, last(value ORDER BY row_id) AS new_value
FROM stored_values
GROUP BY state, date, column_name
HAVING old_value IS DISTINCT FROM new_value
