SELECT id, link_id, parent_id, body, created_utc, score, author, author_flair_text, retrieved_on
FROM comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
