-- uses: chronological_split, clean_transactions
WITH placed AS (
    SELECT category, split, tx_type || floor(abs(amount) / 10) AS cell
    FROM chronological_split JOIN clean_transactions USING (entry_id)
), shares AS (
    SELECT cell, category AS candidate, count(*) / sum(count(*)) OVER (PARTITION BY cell) AS fraction
    FROM placed WHERE split = 'train' GROUP BY cell, category
), levels AS (
    SELECT candidate, coalesce(fraction, 0) AS score,
        count(*) FILTER (split = 'test' AND category = candidate) AS hits,
        count(*) FILTER (split = 'test' AND category <> candidate) AS misses
    FROM placed CROSS JOIN (SELECT DISTINCT category AS candidate FROM placed) LEFT JOIN shares USING (cell, candidate)
    GROUP BY ALL
), areas AS (
    SELECT candidate AS category, sum(p.hits) FILTER (p.score = n.score)::BIGINT AS positives,
        sum(n.misses) FILTER (p.score = n.score)::BIGINT AS negatives,
        sum(p.hits * n.misses * (1 + sign(p.score - n.score)) / 2) / nullif(positives * negatives, 0) AS auc
    FROM levels p JOIN levels n USING (candidate)
    GROUP BY candidate
)
SELECT *, if(count(auc) OVER () = count(*) OVER (), sum(auc * positives) OVER () / sum(positives) OVER (), NULL)
    AS weighted_auc
FROM areas
