SELECT orgunitid, dropboxid, submitterid, lastsubmissiondate, score, feedbackisread
FROM assignment_submissions
WHERE orgunitid IS NOT NULL AND dropboxid IS NOT NULL AND submitterid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY orgunitid, dropboxid, submitterid
    ORDER BY lastsubmissiondate DESC NULLS LAST, score DESC NULLS LAST,
             feedbackisread DESC NULLS LAST
) = 1
