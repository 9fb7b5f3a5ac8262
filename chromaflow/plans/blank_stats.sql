-- Sample-versus-blank area statistics per current feature (cutoff 18250).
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
s AS (
    SELECT feature_id,
           ceil(avg(area) FILTER (WHERE role = 'procedural_blank' AND area > 0)) AS proc_mean,
           avg(area) FILTER (WHERE role = 'real' AND area > 18250) AS sample_mean,
           median(area) FILTER (WHERE role = 'real' AND area > 18250) AS sample_median,
           median(area) FILTER (WHERE role = 'procedural_blank' AND area > 0) AS proc_median,
           median(area) FILTER (WHERE role = 'field_blank' AND area > 0) AS fb_median
    FROM cells GROUP BY feature_id
)
SELECT feature_id, CAST(proc_mean AS DOUBLE) AS proc_mean, sample_mean,
       CAST(round_even(sample_mean / nullif(proc_mean, 0), 0) AS BIGINT) AS mean_ratio,
       sample_median, proc_median, fb_median,
       CAST(round_even(sample_median / nullif(proc_median, 0), 0) AS BIGINT) AS median_ratio_proc,
       CAST(round_even(sample_median / nullif(fb_median, 0), 0) AS BIGINT) AS median_ratio_fb
FROM s
