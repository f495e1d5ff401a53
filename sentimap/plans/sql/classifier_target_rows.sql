-- Positive and negative president-stance training target of every label row.
SELECT Input_id, 'positive' AS polarity,
       CAST(CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM comment_labels
UNION ALL
SELECT Input_id, 'negative' AS polarity,
       CAST(CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM comment_labels
