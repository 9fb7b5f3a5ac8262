-- Real samples per country and in total.
WITH roles AS (
    SELECT sample_id, sheet_pos,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank' ELSE 'real' END AS role
    FROM injections
)
SELECT k.country_code AS country, CAST(count(r.sample_id) AS INTEGER) AS n_real
FROM countries k LEFT JOIN roles r ON r.role = 'real' AND starts_with(r.sample_id, k.country_code)
GROUP BY k.country_code
UNION ALL
SELECT 'ALL', CAST(count(*) AS INTEGER) FROM roles WHERE role = 'real'
