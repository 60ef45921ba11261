WITH $star,
pairs AS (
    SELECT chief_complaint_dispatch, provider_impression_primary, count(*) AS encounters,
           count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes
    FROM star
    WHERE chief_complaint_dispatch NOT IN ('', 'UNKNOWN') AND provider_impression_primary NOT IN ('', 'UNKNOWN')
    GROUP BY ALL
)
SELECT *, encounters / sum(encounters) OVER (PARTITION BY chief_complaint_dispatch) AS complaint_share,
       complaint_share
           / (sum(encounters) OVER (PARTITION BY provider_impression_primary) / sum(encounters) OVER ()) AS lift
FROM pairs
