-- Role and country of every sample column.
WITH roles AS (
    SELECT sample_id, sheet_pos,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank' ELSE 'real' END AS role
    FROM injections
)
SELECT r.sample_id, CAST(r.sheet_pos AS INTEGER) AS sheet_pos, r.role,
       CASE WHEN r.role = 'real' THEN
           (SELECT k.country_code FROM countries k WHERE starts_with(r.sample_id, k.country_code)
            ORDER BY k.list_order LIMIT 1) END AS country
FROM roles r
