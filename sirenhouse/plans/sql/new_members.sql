-- new_members: the members that the clean table adds to the stored dimensions, UNKNOWN included.
clean_rows AS (SELECT * FROM ems_clean),
$clean_values,
$members,
seeds AS (
    SELECT dim_name, 'UNKNOWN' AS value_1, CASE WHEN width > 1 THEN 'UNKNOWN' END AS value_2,
           CASE WHEN width > 2 THEN 'UNKNOWN' END AS value_3
    FROM (VALUES ('county', 1), ('complaint', 2), ('symptom', 2), ('provider', 3), ('disposition', 1),
                 ('destination_type', 1)) dimensions(dim_name, width)
    WHERE dim_name NOT IN (SELECT dim_name FROM members WHERE unknown_flag = 1)
),
new_members AS (
    SELECT *, 1 AS unknown_flag FROM seeds
    UNION ALL
    SELECT *, 0 FROM (
        SELECT dim_name, value_1, value_2, value_3 FROM clean_values
        EXCEPT SELECT dim_name, nullif(value_1, ''), nullif(value_2, ''), nullif(value_3, '') FROM members
        WHERE is_current
        EXCEPT SELECT * FROM seeds)
)
