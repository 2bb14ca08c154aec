SELECT
    file_name,
    line_no,
    CASE
        WHEN line_text = '' THEN 'empty_line'
        WHEN fields[1] NOT IN ('yellow', 'green') THEN 'unknown_type'
        WHEN len(fields) < if(yellow, 20, 22) THEN 'too_few_fields'
        WHEN times[4] IS NULL THEN 'bad_dropoff_time'
        WHEN x IS NULL OR y IS NULL OR abs(x) > 180 OR abs(y) > 90 OR (x = 0 AND y = 0)
            THEN 'bad_dropoff_point'
    END AS reason,
    line_text
FROM (
    SELECT
        *,
        fields[1] = 'yellow' AS yellow,
        if(yellow, doubles[11], doubles[9]) AS x,
        if(yellow, doubles[12], doubles[10]) AS y
    FROM line_fields
)
WHERE reason IS NOT NULL
