-- uses: ongoing_contracts
-- The area under the curve follows from the mean ranks of the delayed contracts' scores.
WITH ranked AS (
    SELECT
        is_delayed, 2026 - infra_year AS score,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
    FROM ongoing_contracts
    WHERE infra_year IS NOT NULL
),
counts AS (
    SELECT
        count(*) FILTER (is_delayed AND score >= 3) AS true_positives,
        count(*) FILTER (NOT is_delayed AND score >= 3) AS false_positives,
        count(*) FILTER (NOT is_delayed AND score < 3) AS true_negatives,
        count(*) FILTER (is_delayed AND score < 3) AS false_negatives,
        nullif(true_positives + false_negatives, 0) AS positives,
        nullif(true_negatives + false_positives, 0) AS negatives,
        sum(mean_rank) FILTER (is_delayed) AS rank_sum
    FROM ranked
)
SELECT
    * EXCLUDE (positives, negatives, rank_sum),
    (true_positives / positives + true_negatives / negatives) / 2 AS balanced_accuracy,
    (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) AS roc_auc
FROM counts
