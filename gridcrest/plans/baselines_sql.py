"""What the ROC analyses of the baselines return, in DuckDB SQL."""

from gridcrest.plans.common_sql import LABELLED_HOURS_SQL, SERIES_MAX_TEMPERATURE_SQL
from gridcrest.plans.feature_sets_sql import STRATIFIED_FOLDS_SQL

MAX_TEMPERATURE_SCORES_SQL = f"""
SELECT fold, label, heat AS score
FROM ({STRATIFIED_FOLDS_SQL}) LEFT JOIN ({SERIES_MAX_TEMPERATURE_SQL}) USING (series_id, delivery_date)
"""

RELATIVE_DEMAND_SCORES_SQL = f"""
SELECT 0 AS fold, label, demand / max(demand) OVER (PARTITION BY series_id) AS score
FROM ({LABELLED_HOURS_SQL}) WHERE demand IS NOT NULL QUALIFY max(demand) OVER (PARTITION BY series_id) > 0
"""

# The area by the rank-sum formula, which shares nothing with the running totals that the jobs use.
_CLASS_COUNTS = "count(score) FILTER (label = 1) AS positives, count(score) FILTER (label = 0) AS negatives"
_MID_RANK = """rank() OVER (PARTITION BY fold ORDER BY score NULLS LAST)
    + (count(*) OVER (PARTITION BY fold, score) - 1) / 2 AS mid_rank"""
_AUC = """(sum(mid_rank) FILTER (label = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS auc"""

ROC_AUC_SQL = f"""
SELECT fold, {_CLASS_COUNTS}, count(label) - count(score) AS unscored, {_AUC}
FROM (SELECT unnest(range(10))::INT AS fold) LEFT JOIN (SELECT *, {_MID_RANK} FROM ({MAX_TEMPERATURE_SCORES_SQL})) USING (fold)
GROUP BY fold
"""

HOURLY_ROC_AUC_SQL = f"SELECT {_CLASS_COUNTS}, {_AUC} FROM (SELECT *, {_MID_RANK} FROM ({RELATIVE_DEMAND_SCORES_SQL}))"

ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT DISTINCT fold, dense_rank() OVER so_far AS point, score AS threshold,
           (sum(label) OVER so_far)::BIGINT AS true_positives, (sum(1 - label) OVER so_far)::BIGINT AS false_positives,
           true_positives / nullif(sum(label) OVER whole, 0) AS tpr,
           false_positives / nullif(sum(1 - label) OVER whole, 0) AS fpr
    FROM ({MAX_TEMPERATURE_SCORES_SQL}) WHERE score IS NOT NULL
    WINDOW whole AS (PARTITION BY fold), so_far AS (PARTITION BY fold ORDER BY score DESC)
    QUALIFY tpr IS NOT NULL AND fpr IS NOT NULL
)
FROM points UNION ALL SELECT DISTINCT fold, 0, NULL, 0, 0, 0, 0 FROM points
"""

ROC_ON_GRID_SQL = f"""
WITH segments AS (
    SELECT *, max(false_positives) OVER (PARTITION BY fold) AS negatives,
           lead(false_positives) OVER along AS next_false,
           lead(tpr) OVER along AS next_tpr, lead(fpr) OVER along AS next_fpr
    FROM ({ROC_CURVE_SQL}) WINDOW along AS (PARTITION BY fold ORDER BY point)
), grid AS (SELECT fold, unnest(range(100))::INT AS grid_index FROM segments WHERE point = 0)
SELECT grid.fold, grid_index, grid_index / 99 AS fpr,
       CASE grid_index WHEN 0 THEN 0 WHEN 99 THEN 1
            ELSE s.tpr + (next_tpr - s.tpr) * (grid_index / 99 - s.fpr) / (next_fpr - s.fpr) END AS tpr
FROM grid LEFT JOIN segments s ON s.fold = grid.fold
 AND false_positives * 99 <= grid_index * negatives AND grid_index * negatives < next_false * 99
"""

MEAN_ROC_BAND_SQL = f"""
SELECT grid_index, fpr, count(*)::INT AS n_folds, avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr,
       greatest(mean_tpr - std_tpr, 0) AS lower_tpr, least(mean_tpr + std_tpr, 1) AS upper_tpr
FROM ({ROC_ON_GRID_SQL}) GROUP BY 1, 2
"""

AUC_SUMMARY_SQL = f"""
SELECT count(auc)::INT AS n_folds,
       (SELECT sum(strip) FROM (
            SELECT (mean_tpr + lag(mean_tpr) OVER (ORDER BY grid_index)) / 2 / 99 AS strip
            FROM ({MEAN_ROC_BAND_SQL}))) AS mean_curve_auc,
       avg(auc) AS mean_fold_auc, stddev_pop(auc) AS auc_std
FROM ({ROC_AUC_SQL})
"""
