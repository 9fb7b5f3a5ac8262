-- Unknown and known current features per keyword.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
k AS (SELECT * FROM (VALUES ('Feature'), ('Peak'), ('Unknown')) t(keyword))
SELECT k.keyword,
       count(*) FILTER (WHERE coalesce(contains(lower(cur.name), lower(k.keyword)), false)) AS n_unknown,
       count(*) FILTER (WHERE NOT coalesce(contains(lower(cur.name), lower(k.keyword)), false)) AS n_known
FROM k CROSS JOIN cur GROUP BY k.keyword
