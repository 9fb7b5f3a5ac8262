-- Detection number and frequency per current feature and country (cutoff 18250).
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
per AS (
    SELECT c.feature_id, k.country_code AS country,
           count(*) FILTER (WHERE c.area > 18250) AS dn
    FROM cells c JOIN countries k ON starts_with(c.sample_id, k.country_code)
    WHERE c.role = 'real'
    GROUP BY c.feature_id, k.country_code
),
n AS (
    SELECT k.country_code AS country, count(r.sample_id) AS n
    FROM countries k LEFT JOIN roles r ON r.role = 'real' AND starts_with(r.sample_id, k.country_code)
    GROUP BY k.country_code
)
SELECT cur.feature_id, n.country, CAST(coalesce(per.dn, 0) AS INTEGER) AS dn,
       CASE WHEN n.n > 0 THEN CAST(round_even(coalesce(per.dn, 0) / n.n * 100, 0) AS BIGINT) END AS df_pct
FROM cur CROSS JOIN n LEFT JOIN per ON per.feature_id = cur.feature_id AND per.country = n.country
