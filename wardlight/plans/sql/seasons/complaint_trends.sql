-- Every complaint type in every observed month, against the same month a year before.
-- uses: parsed_requests
WITH dated AS (
    SELECT complaint_type, year(created_at)::INT AS year_no, month(created_at)::INT AS month_no,
        day(created_at) AS day_no
    FROM parsed_requests
    WHERE created_at IS NOT NULL
), months AS (
    SELECT year_no, month_no, count(DISTINCT day_no)::INT AS days_observed FROM dated GROUP BY ALL
), grid AS (
    SELECT types.complaint_type, months.year_no, months.month_no, count(day_no) AS complaints,
        days_observed
    FROM months
    CROSS JOIN (SELECT DISTINCT complaint_type FROM dated) AS types
    LEFT JOIN dated ON dated.year_no = months.year_no AND dated.month_no = months.month_no
        AND dated.complaint_type IS NOT DISTINCT FROM types.complaint_type
    GROUP BY ALL
)
SELECT grid.*, grid.complaints / grid.days_observed AS complaints_per_day,
    earlier.complaints AS year_before, grid.complaints / nullif(year_before, 0) AS yearly_ratio
FROM grid
LEFT JOIN grid AS earlier ON earlier.year_no = grid.year_no - 1 AND earlier.month_no = grid.month_no
    AND earlier.complaint_type IS NOT DISTINCT FROM grid.complaint_type
