WITH $members,
$fact_roles
SELECT run_id, role_name, count(*) AS facts, count(*) FILTER (unknown_flag = 1) AS on_unknown,
       count(*) - count(unknown_flag) AS without_member, on_unknown / facts AS unknown_share,
       sum(on_unknown) OVER (PARTITION BY role_name) / sum(facts) OVER (PARTITION BY role_name) AS overall_share
FROM fact_roles LEFT JOIN members USING (dim_name, member_key)
GROUP BY run_id, role_name
