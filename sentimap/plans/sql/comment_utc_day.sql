-- UTC calendar day of posting of each comment.
SELECT id, retrieved_on,
       CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS VARCHAR) AS day
FROM comments
