WITH assignments AS (
    SELECT orgunitid, dropboxid, max(duedate) AS due
    FROM assignment_summary
    WHERE orgunitid IS NOT NULL AND dropboxid IS NOT NULL
    GROUP BY ALL
)
SELECT a.orgunitid, a.dropboxid,
       count(s.dropboxid) AS submission_count,
       count(DISTINCT submitterid) AS submitter_count,
       count(*) FILTER (isfinite(score)) AS graded_count,
       avg(score) FILTER (isfinite(score)) AS mean_score,
       median(score) FILTER (isfinite(score)) AS median_score,
       count(*) FILTER (lastsubmissiondate > due) AS late_count,
       count(*) FILTER (feedbackisread) AS feedback_read_count
FROM assignments a
LEFT JOIN (SELECT DISTINCT * FROM assignment_submissions) s USING (orgunitid, dropboxid)
GROUP BY a.orgunitid, a.dropboxid
