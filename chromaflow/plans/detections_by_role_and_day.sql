-- Detections (area > 18250) of current features per injection day and sample role.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
dims AS (
    SELECT sample_id, CAST(injected_at AS DATE) AS day,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank'
                ELSE 'real' END AS role
    FROM injections
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (ord, exported_at, name, cas, quant_mass, base_mass, rt1, rt2, ri_calc, ri_lib,
                               ri_semi_std_np, ri_std_np, ri_ai, ri_source, spectrum, spectrum_pairs, keep,
                               confidence_level, target_hit, norman_hit, area_ave) FROM cur)
    ON COLUMNS(* EXCLUDE (feature_id)) INTO NAME sample_id VALUE area
),
counts AS (
    SELECT d.day, d.role, count(*) AS n_detections, count(DISTINCT c.feature_id) AS n_features
    FROM cells c JOIN dims d USING (sample_id)
    WHERE c.area > 18250 AND NOT isnan(c.area)
    GROUP BY d.day, d.role
),
sizes AS (
    SELECT day, role, count(*) AS n_samples FROM dims GROUP BY day, role
)
SELECT s.day, s.role, CAST(s.n_samples AS BIGINT) AS n_samples,
       CAST(coalesce(c.n_detections, 0) AS BIGINT) AS n_detections,
       coalesce(c.n_detections, 0) / s.n_samples AS detections_per_sample,
       CAST(coalesce(c.n_features, 0) AS BIGINT) AS n_features
FROM sizes s LEFT JOIN counts c USING (day, role)
