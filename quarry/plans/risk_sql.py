"""Reference SQL (DuckDB dialect) stating what the claim-risk table jobs return."""

CLAIM_CLASS_COUNTS_SQL = """
SELECT target, count(*) AS n FROM driver_train WHERE target IS NOT NULL GROUP BY target"""

CLAIM_LABEL_INDEX_SQL = """
WITH c AS (SELECT target, count(*) AS n FROM driver_train GROUP BY target),
r AS (SELECT target, CAST(row_number() OVER (ORDER BY n DESC, CAST(target AS VARCHAR)) - 1 AS DOUBLE) AS label FROM c)
SELECT d.id, d.target, r.label FROM driver_train d JOIN r ON d.target = r.target"""

FEATURE_MISSING_RATES_SQL = """
WITH u AS (
  SELECT 'train' AS split, name AS feature, value FROM (UNPIVOT (SELECT * EXCLUDE (id, target) FROM driver_train)
    ON COLUMNS(*) INTO NAME name VALUE value)
  UNION ALL
  SELECT 'test', name, value FROM (UNPIVOT (SELECT * EXCLUDE (id) FROM driver_test)
    ON COLUMNS(*) INTO NAME name VALUE value))
SELECT feature, split, count(*) AS n_rows, count(*) FILTER (WHERE value = -1) AS n_missing,
       count(*) FILTER (WHERE value = -1) / count(*) AS missing_rate
FROM u GROUP BY feature, split"""

CATEGORY_CLAIM_RATES_SQL = """
SELECT name AS feature, CAST(value AS INTEGER) AS level, count(*) AS n_rows,
       count(*) FILTER (WHERE target = 1) AS n_claims, count(*) FILTER (WHERE target = 1) / count(*) AS claim_rate
FROM (UNPIVOT (SELECT target, COLUMNS('.*_cat$') FROM driver_train)
      ON COLUMNS('.*_cat$') INTO NAME name VALUE value)
GROUP BY name, value"""

TRAIN_TEST_DRIFT_SQL = """
WITH tr AS (SELECT name AS feature, avg(value) AS m, stddev_samp(value) AS s FROM (
    UNPIVOT (SELECT * EXCLUDE (id, target) FROM driver_train) ON COLUMNS(*) INTO NAME name VALUE value)
  GROUP BY name),
te AS (SELECT name AS feature, avg(value) AS m, stddev_samp(value) AS s FROM (
    UNPIVOT (SELECT * EXCLUDE (id) FROM driver_test) ON COLUMNS(*) INTO NAME name VALUE value)
  GROUP BY name)
SELECT tr.feature, tr.m AS mean_train, te.m AS mean_test, tr.s AS std_train, te.s AS std_test,
       te.m - tr.m AS mean_diff
FROM tr JOIN te ON tr.feature = te.feature"""

FEATURE_AUC_SCREEN_SQL = """
WITH u AS (SELECT name AS feature, CAST(value AS DOUBLE) AS score, target FROM (
    UNPIVOT (SELECT * EXCLUDE (id) FROM driver_train) ON COLUMNS(* EXCLUDE (target))
    INTO NAME name VALUE value)),
g AS (SELECT feature, score, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target <> 1) AS n
      FROM u GROUP BY feature, score),
c AS (SELECT feature, score, p, n,
             sum(p) OVER (PARTITION BY feature ORDER BY score DESC) AS tp,
             sum(n) OVER (PARTITION BY feature ORDER BY score DESC) AS fp,
             sum(p) OVER (PARTITION BY feature) AS all_p, sum(n) OVER (PARTITION BY feature) AS all_n FROM g)
SELECT feature, CASE WHEN max(all_p) > 0 AND max(all_n) > 0
                     THEN sum((n / all_n) * ((tp + tp - p) / all_p) / 2) END AS auroc
FROM c GROUP BY feature"""
