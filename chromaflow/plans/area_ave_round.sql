-- Exported average area rounded half to even.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
)
SELECT feature_id, CAST(round_even(CASE WHEN isnan(area_ave) THEN NULL ELSE area_ave END, 0) AS BIGINT) AS area_ave
FROM cur
