-- Current-feature table after upserting all exports.
WITH e AS (
    SELECT feature_id, exported_at, count(*) AS n_rows, any_value(ord) AS ord,
           any_value(confidence_level) AS confidence_level, any_value(keep) AS keep
    FROM feature_sheet GROUP BY feature_id, exported_at
),
f AS (
    SELECT *, min(exported_at) OVER w AS first_exported_at, sum(n_rows) OVER w AS total_rows,
           count(*) OVER w AS n_exports,
           row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) AS rn
    FROM e WINDOW w AS (PARTITION BY feature_id)
)
SELECT feature_id, ord, exported_at, first_exported_at, CAST(total_rows AS INTEGER) AS n_rows,
       CAST(n_exports AS INTEGER) AS n_exports, confidence_level, keep
FROM f WHERE rn = 1
