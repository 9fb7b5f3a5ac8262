-- Detections, priority and ranking of every feature of the campaign (cutoff 18250), roles from the injection list.
WITH cur AS (
    SELECT feature_id, injection_id, CASE WHEN isnan(area) THEN NULL ELSE area END AS area FROM campaign_areas
    QUALIFY row_number() OVER (PARTITION BY feature_id, injection_id ORDER BY integrated_at DESC) = 1
),
cells AS (SELECT c.*, i.role FROM cur c LEFT JOIN campaign_injections i USING (injection_id)),
n AS (SELECT count(*) AS n_real FROM campaign_injections WHERE role = 'real'),
blank AS (
    SELECT feature_id, ceil(avg(area) FILTER (WHERE role = 'procedural_blank' AND area > 0)) AS b,
           count(*) FILTER (WHERE role = 'real' AND area > 18250) AS dn,
           count(*) FILTER (WHERE role IN ('procedural_blank', 'field_blank') AND area > 18250) AS dn_blanks
    FROM cells GROUP BY feature_id
),
strong AS (
    SELECT feature_id, count(*) AS n_strong FROM cells JOIN blank USING (feature_id)
    WHERE role = 'real' AND area > 18250 AND area / b >= 5 GROUP BY feature_id
),
sheet AS (
    SELECT feature_id, name, keep, confidence_level, target_hit, norman_hit FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
judged AS (
    SELECT b.feature_id, b.dn, b.dn_blanks, coalesce(contains(s.name, 'Feature'), false) AS unknown,
           coalesce(s.keep IN ('IS', 'RS', 'Mix1', 'Mix2', 'Mix1&2', 'X', '(X)'), false) OR coalesce(s.confidence_level IN (1, 2), false)
               OR s.target_hit IS NOT NULL OR s.norman_hit IS NOT NULL AS exempt,
           b.b IS NOT NULL AND b.dn > 0 AND b.dn >= 0.1 * n_real AND 2 * coalesce(t.n_strong, 0) >= b.dn AS passed, n_real
    FROM blank b LEFT JOIN strong t USING (feature_id) LEFT JOIN sheet s USING (feature_id), n
)
SELECT feature_id, CAST(dn AS INTEGER) AS dn, CAST(dn_blanks AS INTEGER) AS dn_blanks, exempt,
       CASE WHEN exempt OR passed THEN 2 ELSE 0 END AS priority,
       CASE WHEN exempt OR passed THEN 2 WHEN unknown AND n_real > 0 AND 1000 * dn >= 25 * n_real THEN 1 ELSE 0 END AS ranking
FROM judged
