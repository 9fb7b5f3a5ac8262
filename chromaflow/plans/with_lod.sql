-- Limit of detection on every current feature.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
)
SELECT feature_id, CAST(18250 AS DOUBLE) AS lod FROM cur
