"""DuckDB reference queries for alert thresholds and calibration over a `cases` table of scored days."""

ALERT_THRESHOLDS_SQL = """
WITH leads AS (
    SELECT lead_days, unnest([60, 80, 100]) AS target_percent,
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM cases GROUP BY lead_days
), choices AS (
    SELECT lead_days AS choice_lead, threshold,
           count(*) FILTER (label = 1) AS n_hits, count(*) FILTER (label = 0) AS n_false_alarms
    FROM (SELECT DISTINCT lead_days, p1 AS threshold FROM cases WHERE label = 1) JOIN cases USING (lead_days)
    WHERE p1 >= threshold GROUP BY ALL
)
SELECT leads.*, threshold, coalesce(n_hits, 0) AS hits, coalesce(n_false_alarms, 0) AS false_alarms,
       positives - hits AS misses
FROM leads LEFT JOIN choices ON choice_lead = lead_days AND 100 * n_hits >= target_percent * positives
QUALIFY row_number() OVER (PARTITION BY lead_days, target_percent ORDER BY threshold DESC) = 1
"""

# Isotonic regression via the max-min formula: the fitted value at a score is the maximum over low <= score of the
# minimum over high >= score of the mean label in [low, high].
ISOTONIC_CHANCES_SQL = """
WITH scores AS (
    SELECT p1, count(*) AS n, sum(label) AS peaks,
           sum(n) OVER (ORDER BY p1) AS n_so_far, sum(peaks) OVER (ORDER BY p1) AS peaks_so_far
    FROM cases GROUP BY p1
), stretches AS (
    SELECT high.p1, min((high.peaks_so_far - low.peaks_so_far + low.peaks) / (high.n_so_far - low.n_so_far + low.n))
        OVER (PARTITION BY low.p1 ORDER BY high.p1 DESC) AS least_mean
    FROM scores low JOIN scores high ON low.p1 <= high.p1
)
SELECT p1, max(least_mean) AS chance FROM stretches GROUP BY p1
"""
