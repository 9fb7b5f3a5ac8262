-- Positive areas corrected by the nearest internal standard found in the same sample.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
roles AS (
    SELECT sample_id, sheet_pos,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank' ELSE 'real' END AS role
    FROM injections
),
wide AS (SELECT * EXCLUDE (ord, exported_at, name, cas, quant_mass, base_mass, rt1, rt2, ri_calc, ri_lib, ri_semi_std_np, ri_std_np, ri_ai, ri_source, spectrum, spectrum_pairs, keep, confidence_level, target_hit, norman_hit, area_ave) FROM cur),
cells AS (
    SELECT u.feature_id, u.sample_id, r.sheet_pos, r.role, CASE WHEN isnan(u.area) THEN NULL ELSE u.area END AS area
    FROM wide UNPIVOT INCLUDE NULLS (area FOR sample_id IN (COLUMNS(* EXCLUDE (feature_id)))) u
    JOIN roles r USING (sample_id)
),
used AS (
    SELECT c.feature_id, c.ord, c.rt1, c.rt2, c.keep, l.sample_id, l.area
    FROM cells l JOIN cur c USING (feature_id) WHERE l.area > 0
),
refs AS (SELECT feature_id, median(area) AS reference FROM used WHERE keep = 'IS' GROUP BY feature_id),
standards AS (SELECT u.*, r.reference FROM used u JOIN refs r USING (feature_id)),
chosen AS (
    SELECT u.feature_id, u.sample_id, u.area, s.feature_id AS standard_id, s.reference / s.area AS factor
    FROM used u LEFT JOIN standards s USING (sample_id)
    QUALIFY row_number() OVER (PARTITION BY u.feature_id, u.sample_id
        ORDER BY round(abs(u.rt1 - s.rt1), 3), round(abs(u.rt2 - s.rt2), 3), s.ord) = 1
)
SELECT feature_id, sample_id, area, standard_id, factor, area * factor AS corrected_area FROM chosen
