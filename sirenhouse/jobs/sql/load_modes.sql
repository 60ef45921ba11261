WITH $load_sizes
SELECT 1 AS call_no, false AS accepted, clean AS clean_rows, rejects AS reject_rows, facts AS fact_rows,
       old_mark AS bookmark, 0 AS steps_logged
FROM load_sizes
UNION ALL
SELECT 2, true, clean, rejects, facts + facts_from_old, old_mark, 1 FROM load_sizes
UNION ALL
SELECT 3, true, clean + more_clean, rejects + more_rejects, facts + facts_from_old, new_mark, 1 FROM load_sizes
UNION ALL
SELECT 4, true, clean + more_clean, rejects + more_rejects, facts + facts_from_old + facts_from_new, new_mark, 2
FROM load_sizes
