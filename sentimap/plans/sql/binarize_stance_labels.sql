-- Positive and negative 0/1 indicator of each of the three stance codes, per label row.
SELECT Input_id,
       CAST(CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS INTEGER) AS pdjt,
       CAST(CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS INTEGER) AS ndjt,
       CAST(CASE WHEN labeldem = 1 THEN 1 ELSE 0 END AS INTEGER) AS pdem,
       CAST(CASE WHEN labeldem = -1 THEN 1 ELSE 0 END AS INTEGER) AS ndem,
       CAST(CASE WHEN labelgop = 1 THEN 1 ELSE 0 END AS INTEGER) AS pgop,
       CAST(CASE WHEN labelgop = -1 THEN 1 ELSE 0 END AS INTEGER) AS ngop
FROM comment_labels
