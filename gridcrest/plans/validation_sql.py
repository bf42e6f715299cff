"""DuckDB SQL reference queries for the validation jobs that have exact results."""

from gridcrest.operators.features import HOURLY_FEATURES
from gridcrest.plans.feature_sets_sql import HOURLY_TRAINING_SET_SQL

# Compute bin edges per training split with a full sort. Expects a `cells` table of fold, label, feature and value.
SPLIT_CUTS_SQL = """
WITH splits AS (
    SELECT held_out, cells.* FROM cells JOIN (SELECT DISTINCT fold AS held_out FROM cells) ON fold <> held_out
), classes AS (
    SELECT held_out, feature, 1 - label AS label, count(*) AS other_class FROM splits GROUP BY 1, 2, 3
), weights AS (
    SELECT held_out, feature, value, sum(other_class) AS weight
    FROM splits JOIN classes USING (held_out, feature, label) WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(weight) OVER upward AS so_far, lead(value) OVER upward AS next_value,
           sum(weight) OVER whole AS total, count(*) OVER whole AS n_values, max(value) OVER whole AS highest
    FROM weights WINDOW whole AS (PARTITION BY held_out, feature), upward AS (whole ORDER BY value)
)
SELECT held_out AS fold, feature, row_number() OVER (PARTITION BY held_out, feature ORDER BY value)::INT AS cut_no,
       (value + next_value) / 2 AS cut
FROM ranked
WHERE next_value IS NOT NULL AND (n_values <= 64 OR so_far * 64 // total > (so_far - weight) * 64 // total
                                  OR next_value = highest AND so_far * 64 // total < 63)
"""

HOURLY_BIN_CUTS_SQL = f"""
WITH cells AS (
    SELECT fold, label, unnest({list(HOURLY_FEATURES)}) AS feature,
           unnest([{", ".join(HOURLY_FEATURES)}]::DOUBLE[]) AS value
    FROM (SELECT *, (ntile(10) OVER (PARTITION BY series_id, label ORDER BY ts) - 1)::INT AS fold
          FROM ({HOURLY_TRAINING_SET_SQL}))
)
FROM ({SPLIT_CUTS_SQL})
"""
