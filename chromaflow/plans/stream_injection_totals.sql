-- Peaks and total area of every injection, from the latest integration of each peak.
WITH cur AS (
    SELECT * FROM campaign_areas
    QUALIFY row_number() OVER (PARTITION BY feature_id, injection_id ORDER BY integrated_at DESC) = 1
)
SELECT injection_id,
       count(*) FILTER (area > 0 AND NOT isnan(area)) AS n_peaks,
       coalesce(sum(area) FILTER (area > 0 AND NOT isnan(area)), 0) AS total_area,
       max(integrated_at) AS last_integrated_at,
       injection_id IN (SELECT injection_id FROM campaign_injections) AS listed
FROM cur GROUP BY injection_id
