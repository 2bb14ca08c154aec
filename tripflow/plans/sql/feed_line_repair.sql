WITH
steps AS (
    SELECT
        file_name, line_no, line_text,
        if(contains(line_text, ','), line_text, replace(line_text, ';', ',')) AS separated,
        string_split(separated, ',') AS fields,
        CASE
            WHEN regexp_full_match(fields[1], ' *[Yy][Ee][Ll][Ll][Oo][Ww] *') THEN 'yellow'
            WHEN regexp_full_match(fields[1], ' *[Gg][Rr][Ee][Ee][Nn] *') THEN 'green'
            ELSE fields[1]
        END AS spelt,
        (fields[5] IN ('Y', 'N')) IS TRUE AS looks_green,
        (fields[10] IN ('Y', 'N')) IS TRUE AS looks_yellow,
        CASE
            WHEN spelt NOT IN ('yellow', 'green', '') OR looks_green = looks_yellow THEN spelt
            ELSE if(looks_green, 'green', 'yellow')
        END AS tag,
        array_to_string(if(tag = 'green', fields[9:10], fields[11:12]), ',') AS point,
        try_cast(split_part(point, ',', 1) AS DOUBLE) AS x,
        try_cast(split_part(point, ',', 2) AS DOUBLE) AS y
    FROM trip_lines
)
SELECT
    file_name,
    line_no,
    concat_ws(
        ',',
        if(separated <> line_text, 'separator', NULL),
        if(spelt <> fields[1], 'spelling', NULL),
        if(tag <> spelt, 'layout', NULL)
    ) AS repairs,
    array_to_string([tag] || fields[2:], ',') AS repaired_text
FROM steps
WHERE repairs <> ''
    AND tag IN ('yellow', 'green')
    AND regexp_full_match(fields[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND year(try_cast(fields[4] AS TIMESTAMP)) > 0
    AND regexp_full_match(point, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?')
    AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)
