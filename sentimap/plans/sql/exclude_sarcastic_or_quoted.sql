-- Comment rows whose id has no record that is sarcastic or a quote.
SELECT id, link_id, body, created_utc, score, author_flair_text, retrieved_on
FROM comments
WHERE id NOT IN (
    SELECT id FROM comments
    WHERE body IS NOT NULL AND (contains(body, '/s') OR starts_with(body, '&gt'))
)
