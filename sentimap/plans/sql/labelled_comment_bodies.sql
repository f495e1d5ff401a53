-- Bodies of every label row x comment row pair with exactly equal ids.
SELECT c.id, c.body
FROM comment_labels l
JOIN comments c ON c.id = l.Input_id
