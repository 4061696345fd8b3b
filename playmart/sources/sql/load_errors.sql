WITH misfits AS (
    SELECT feed, file_path, line_no, arg_min(name, column_no) AS column_name
    FROM (${raw_values})
    WHERE NOT fits
    GROUP BY feed, file_path, line_no
)
SELECT feed, file_path, line_no, if(object IS NULL, 'not_an_object', 'bad_value') AS reason,
       column_name, body
FROM (${raw_records}) LEFT JOIN misfits USING (feed, file_path, line_no)
WHERE object IS NULL OR column_name IS NOT NULL
