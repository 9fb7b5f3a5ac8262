-- Detection numbers and frequencies per current feature (cutoff 18250).
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
roles AS (
    SELECT sample_id,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank'
                ELSE 'real' END AS role
    FROM injections
),
n AS (
    SELECT count(*) FILTER (WHERE role = 'real') AS n_real,
           count(*) FILTER (WHERE role <> 'real') AS n_blank,
           count(*) FILTER (WHERE role = 'procedural_blank') AS n_proc
    FROM roles
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (ord, exported_at, name, cas, quant_mass, base_mass, rt1, rt2, ri_calc, ri_lib,
                               ri_semi_std_np, ri_std_np, ri_ai, ri_source, spectrum, spectrum_pairs, keep,
                               confidence_level, target_hit, norman_hit, area_ave) FROM cur)
    ON COLUMNS(* EXCLUDE (feature_id)) INTO NAME sample_id VALUE area
),
counts AS (
    SELECT c.feature_id,
           count(*) FILTER (WHERE r.role = 'real' AND c.area > 18250 AND NOT isnan(c.area)) AS dn,
           count(*) FILTER (WHERE r.role <> 'real' AND c.area > 18250 AND NOT isnan(c.area)) AS dn_blanks,
           count(*) FILTER (WHERE r.role = 'procedural_blank' AND c.area > 18250 AND NOT isnan(c.area)) AS dn_proc
    FROM cells c JOIN roles r USING (sample_id)
    GROUP BY c.feature_id
)
SELECT cur.feature_id,
       CAST(coalesce(dn, 0) AS INTEGER) AS dn,
       CAST(round_even(coalesce(dn, 0) / n.n_real * 100, 0) AS BIGINT) AS df_pct,
       CAST(coalesce(dn_blanks, 0) AS INTEGER) AS dn_blanks,
       CAST(round_even(coalesce(dn_blanks, 0) / n.n_blank * 100, 0) AS BIGINT) AS df_blanks_pct,
       CAST(coalesce(dn_proc, 0) AS INTEGER) AS dn_proc,
       CAST(round_even(coalesce(dn_proc, 0) / n.n_proc * 100, 0) AS BIGINT) AS df_proc_pct
FROM cur CROSS JOIN n LEFT JOIN counts USING (feature_id)
