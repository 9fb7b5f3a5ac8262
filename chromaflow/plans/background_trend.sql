-- Least-squares slope of log10 blank areas per 30 days, with its standard error.
WITH cur AS (
    SELECT feature_id, injection_id, area FROM campaign_areas
    QUALIFY row_number() OVER (PARTITION BY feature_id, injection_id ORDER BY integrated_at DESC) = 1
),
points AS (
    SELECT feature_id, log10(area) AS y, epoch_us(injected_at) / (30 * 86400 * 1e6) AS t
    FROM cur JOIN campaign_injections USING (injection_id)
    WHERE area > 0 AND NOT isnan(area) AND role IN ('procedural_blank', 'field_blank')
),
lines AS (
    SELECT feature_id, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS start, regr_sxx(y, t) AS sxx
    FROM points GROUP BY feature_id HAVING count(*) >= 3 AND min(t) < max(t)
),
fits AS (
    SELECT feature_id, any_value(n) AS n, any_value(slope) AS slope,
           sqrt(sum((y - start - slope * t) ** 2) / (any_value(n) - 2) / any_value(sxx)) AS std_error
    FROM points JOIN lines USING (feature_id) GROUP BY feature_id
)
SELECT feature_id, n, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope,
       CASE WHEN std_error < 1e-9 THEN 0 ELSE std_error END AS std_error
FROM fits
