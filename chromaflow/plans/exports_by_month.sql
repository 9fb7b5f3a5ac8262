-- Export volume per calendar month (UTC), all rows.
WITH f AS (
    SELECT feature_id, exported_at, min(exported_at) OVER (PARTITION BY feature_id) AS first_at
    FROM feature_sheet
)
SELECT CAST(date_trunc('month', exported_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT feature_id) AS n_features,
       count(*) FILTER (WHERE exported_at > first_at) AS n_reexports
FROM f GROUP BY 1
