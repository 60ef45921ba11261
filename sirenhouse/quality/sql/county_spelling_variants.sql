WITH spellings AS (
    SELECT upper(trim(incident_county, ' ')) AS spelling, count(*) AS spelling_rows
    FROM ems_raw WHERE trim(incident_county, ' ') <> '' GROUP BY 1
)
-- DuckDB's levenshtein counts bytes, so the single edit is spelled out in characters.
SELECT s.spelling, s.spelling_rows, c.spelling AS suggestion, c.spelling_rows AS suggestion_rows
FROM spellings s
JOIN spellings c ON c.spelling_rows >= 10 * s.spelling_rows AND abs(length(c.spelling) - length(s.spelling)) <= 1
WHERE list_bool_or(list_transform(
    range(greatest(length(s.spelling), length(c.spelling))),
    lambda i: left(s.spelling, i) = left(c.spelling, i)
              AND substr(s.spelling, i + if(length(s.spelling) >= length(c.spelling), 2, 1))
                  = substr(c.spelling, i + if(length(c.spelling) >= length(s.spelling), 2, 1))))
QUALIFY row_number() OVER (PARTITION BY s.spelling ORDER BY c.spelling_rows DESC, c.spelling) = 1
