-- Latest export time, rows and distinct exports per feature.
SELECT feature_id, max(exported_at) AS exported_at, count(*) AS n_rows, count(DISTINCT exported_at) AS n_exports
FROM feature_sheet GROUP BY feature_id
