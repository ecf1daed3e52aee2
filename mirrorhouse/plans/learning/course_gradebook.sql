WITH latest AS (
    SELECT * FROM assignment_submissions
    WHERE submitterid IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY orgunitid, dropboxid, submitterid
                               ORDER BY lastsubmissiondate DESC NULLS LAST, score DESC) = 1
), worths AS (
    SELECT orgunitid, dropboxid, max(possiblescore) AS worth
    FROM assignment_summary
    WHERE isfinite(possiblescore)
    GROUP BY ALL
)
SELECT orgunitid, submitterid AS userid, count(*) AS graded_count, sum(score) AS userpoints,
       sum(worth) AS maxpoints, 100 * sum(score) / sum(worth) AS grade_percent
FROM latest JOIN worths USING (orgunitid, dropboxid)
WHERE worth > 0
GROUP BY orgunitid, submitterid
