-- Summary of positive area cells of current features.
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
v AS (SELECT area AS v FROM cells WHERE area > 0)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.90) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99,
       max(v) AS max
FROM v
