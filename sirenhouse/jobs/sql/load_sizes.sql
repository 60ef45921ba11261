-- load_sizes: the sizes of the tables, and what silver and gold add to them.
$silver_increment,
load_sizes AS (
    SELECT
        (SELECT count(*) FROM ems_clean) AS clean,
        (SELECT count(*) FROM ems_reject) AS rejects,
        (SELECT count(*) FROM fact_encounter) AS facts,
        (SELECT count(*) FROM raw_rows) AS waiting,
        (SELECT count(*) FROM new_clean) AS more_clean,
        (SELECT count(*) FROM new_rejects) AS more_rejects,
        (SELECT count(*) FROM (SELECT record_hash FROM ems_clean EXCEPT SELECT record_hash FROM fact_encounter))
            AS facts_from_old,
        (SELECT count(*) FROM (SELECT record_hash FROM new_clean EXCEPT SELECT record_hash FROM fact_encounter))
            AS facts_from_new,
        (SELECT last_id FROM bookmark) AS old_mark,
        coalesce((SELECT max(bronze_id) FROM raw_rows), (SELECT last_id FROM bookmark)) AS new_mark
)
