-- Sarcasm and quote flags of each comment on its raw body.
SELECT id, retrieved_on,
       coalesce(contains(body, '/s'), false) AS sarcastic,
       coalesce(starts_with(body, '&gt'), false) AS quoted
FROM comments
