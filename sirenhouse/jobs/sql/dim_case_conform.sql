WITH $members,
$fact_roles,
grouped AS (
    SELECT
        dim_name, member_key,
        first(member_key) OVER (
            PARTITION BY dim_name, lower(rtrim(coalesce(value_1, ''), ' ')), lower(rtrim(coalesce(value_2, ''), ' ')),
                         lower(rtrim(coalesce(value_3, ''), ' ')), is_current, effective_start, effective_end
            ORDER BY unknown_flag = 1 DESC, member_key) AS surviving_key,
        (SELECT count(*) FROM fact_roles r
            WHERE r.dim_name = m.dim_name AND r.member_key = m.member_key) AS fact_refs_before
    FROM members m
)
SELECT *, if(member_key = surviving_key, sum(fact_refs_before) OVER (PARTITION BY dim_name, surviving_key), 0)::BIGINT
              AS fact_refs_after
FROM grouped
