-- Every comment paired with every story record its link id points to.
SELECT c.id, c.created_utc, s.score AS sub_score, s.title, c.score AS com_score,
       c.author_flair_text AS states, c.body
FROM comments c
JOIN submissions s ON s.id = substring(c.link_id, 4)
