-- Campaign areas scaled by reference / level of the batch's quality controls.
WITH cur AS (
    SELECT feature_id, injection_id, area FROM campaign_areas
    QUALIFY row_number() OVER (PARTITION BY feature_id, injection_id ORDER BY integrated_at DESC) = 1
),
used AS (
    SELECT c.*, i.batch_no, i.role FROM cur c JOIN campaign_injections i USING (injection_id)
    WHERE c.area > 0 AND NOT isnan(c.area)
),
levels AS (SELECT feature_id, batch_no, median(area) AS level FROM used WHERE role = 'qc' GROUP BY ALL),
refs AS (SELECT feature_id, median(level) AS reference FROM levels GROUP BY ALL)
SELECT feature_id, injection_id, batch_no, area, reference / level AS factor, area * reference / level AS corrected_area
FROM used LEFT JOIN levels USING (feature_id, batch_no) LEFT JOIN refs USING (feature_id)
