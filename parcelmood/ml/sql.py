"""The preparation steps with exact results, restated in plain DuckDB SQL. The tests compare the two."""

# One row per delivered row and feature.
FEATURE_CELLS = """
cells AS MATERIALIZED (
    SELECT row_id, batch_no, is_satisfied, unnest(names) AS feature,
        generate_subscripts(names, 1)::INT AS feature_no, unnest([if(isnan(x), NULL, x) FOR x IN numbers]) AS x
    FROM (
        SELECT row_id, batch_no, is_satisfied,
            [UNPACK(alias(COLUMNS(* EXCLUDE (row_id, batch_no, order_id, review_score, is_satisfied))))] AS names,
            [UNPACK(COLUMNS(* EXCLUDE (row_id, batch_no, order_id, review_score, is_satisfied))::DOUBLE)]
                AS numbers
        FROM processed_orders))"""

FEATURE_FILL_VALUES = f"""
WITH {FEATURE_CELLS}
SELECT feature, feature_no, count(*) - count(x) AS missing, min(x) AS min_value, max(x) AS max_value,
    median(x) AS fill_value, count(DISTINCT x) > 1 AS kept
FROM cells WHERE is_satisfied IN (0, 1) GROUP BY 1, 2"""

STANDARD_SCALE = f"""
WITH {FEATURE_CELLS},
fills AS (SELECT feature, coalesce(median(x) FILTER (batch_no = 0), 0) AS fill FROM cells GROUP BY 1),
filled AS (SELECT *, coalesce(x, fill) AS v FROM cells JOIN fills USING (feature)),
moments AS (
    SELECT feature, avg(v) AS mean, if(min(v) < max(v), stddev_pop(v), 1) AS deviation
    FROM filled WHERE batch_no = 0 GROUP BY 1)
SELECT row_id, batch_no, list((v - coalesce(mean, 0)) / coalesce(deviation, 1) ORDER BY feature_no) AS scaled
FROM filled LEFT JOIN moments USING (feature) GROUP BY 1, 2"""

BALANCED_WEIGHTS = """
SELECT row_id, is_satisfied, count(*) OVER own_class / count(*) OVER () AS class_share,
    count(*) OVER () / (count(DISTINCT is_satisfied) OVER () * count(*) OVER own_class) AS weight
FROM processed_orders WHERE is_satisfied IN (0, 1)
WINDOW own_class AS (PARTITION BY is_satisfied)"""

ANOVA_SELECT = f"""
WITH {FEATURE_CELLS},
filled AS (
    SELECT feature, is_satisfied, coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS v
    FROM cells WHERE is_satisfied IN (0, 1)),
centred AS (
    SELECT *, avg(v) OVER (PARTITION BY feature) AS mean,
        avg(v) OVER (PARTITION BY feature, is_satisfied) AS class_mean
    FROM filled),
scores AS (
    SELECT feature, avg(v) FILTER (is_satisfied = 0) AS mean_unsatisfied,
        avg(v) FILTER (is_satisfied = 1) AS mean_satisfied,
        CASE WHEN count(DISTINCT is_satisfied) = 2 AND count(*) > 2
            THEN sum((class_mean - mean) ** 2) / (sum((v - class_mean) ** 2) / (count(*) - 2)) END AS f_value
    FROM centred GROUP BY 1 HAVING min(v) < max(v))
SELECT *, row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature) <= 30 AS selected FROM scores"""
