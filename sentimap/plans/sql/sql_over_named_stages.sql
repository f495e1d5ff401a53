-- Labelled comments per story title over the stored stages.
SELECT s.title, COUNT(*) AS labelled_comments
FROM comments c
JOIN submissions s ON s.id = substring(c.link_id, 4)
JOIN comment_labels l ON l.Input_id = c.id
GROUP BY s.title
