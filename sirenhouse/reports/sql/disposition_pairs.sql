WITH $star
SELECT destination_type, disposition_ed, disposition_hospital, count(*) AS encounters,
       count(*) FILTER (injury_flg = 'Y') AS injury_yes,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_type, disposition_ed) AS share_of_ed
FROM star
GROUP BY 1, 2, 3
