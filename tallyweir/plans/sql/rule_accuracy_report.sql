-- uses: rule_confusion_matrix
WITH classes AS (
    SELECT true_category AS category, pair_count AS hits,
        sum(pair_count) OVER (PARTITION BY true_category)::BIGINT AS support,
        sum(pair_count) OVER (PARTITION BY predicted_category)::BIGINT AS predicted_count
    FROM rule_confusion_matrix QUALIFY true_category = predicted_category
)
SELECT category, support, predicted_count, hits / greatest(1, predicted_count) AS "precision",
    hits / greatest(1, support) AS recall, if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
    sum(hits) OVER () / sum(support) OVER () AS accuracy, avg(f1) OVER () AS f1_macro,
    sum(f1 * support) OVER () / sum(support) OVER () AS f1_weighted
FROM classes
