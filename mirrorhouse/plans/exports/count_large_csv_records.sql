WITH lines AS (
    SELECT file_name, line_no, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM csv_lines
), running AS (
    SELECT *, sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes AS earlier
    FROM lines
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (earlier % 2 = 0) - 1 AS record_count,
       sum(quotes) % 2 = 1 AS ends_in_quote
FROM running
GROUP BY file_name
