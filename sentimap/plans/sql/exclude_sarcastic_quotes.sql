-- Comment rows whose id has no record that is both sarcastic (contains '/s') and a quote
-- (starts with '&gt'); all versions of a flagged id go.
SELECT id, link_id, body, created_utc, score, author_flair_text, retrieved_on
FROM comments
WHERE id NOT IN (
    SELECT id FROM comments
    WHERE body IS NOT NULL AND contains(body, '/s') AND starts_with(body, '&gt')
)
