-- Library retention index filled from fallback sources.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
n AS (
    SELECT feature_id, ri_calc,
           CASE WHEN isnan(ri_lib) THEN NULL ELSE ri_lib END AS l,
           CASE WHEN isnan(ri_semi_std_np) THEN NULL ELSE ri_semi_std_np END AS s,
           CASE WHEN isnan(ri_std_np) THEN NULL ELSE ri_std_np END AS t,
           CASE WHEN isnan(ri_ai) THEN NULL ELSE ri_ai END AS a,
           CASE WHEN ri_source IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
                THEN NULL ELSE ri_source END AS src
    FROM cur
),
filled AS (
    SELECT feature_id, coalesce(l, s, t, a) AS ri_lib,
           CASE WHEN l IS NOT NULL OR s IS NOT NULL THEN 'Semi-Std_NP' WHEN t IS NOT NULL THEN 'Std_NP'
                WHEN a IS NOT NULL THEN 'AI' ELSE src END AS ri_source,
           CASE WHEN isnan(ri_calc) THEN NULL ELSE ri_calc END - coalesce(l, s, t, a) AS ri_delta
    FROM n
)
SELECT feature_id, ri_lib, ri_source, ri_delta FROM filled
