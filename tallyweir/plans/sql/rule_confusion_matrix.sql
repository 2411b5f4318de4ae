-- uses: hand_label_pairs
WITH classes AS (
    SELECT true_category AS name FROM hand_label_pairs UNION SELECT predicted_category FROM hand_label_pairs
), cells AS (
    SELECT t.name AS true_category, p.name AS predicted_category, count(h.true_category) AS pair_count
    FROM classes t CROSS JOIN classes p
    LEFT JOIN hand_label_pairs h ON h.true_category = t.name AND h.predicted_category = p.name
    GROUP BY t.name, p.name
)
SELECT *, pair_count / greatest(1, sum(pair_count) OVER (PARTITION BY true_category)) AS row_share FROM cells
