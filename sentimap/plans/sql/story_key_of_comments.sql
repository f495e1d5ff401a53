-- Story id of each comment: its link id without the first three characters.
SELECT id, retrieved_on, substring(link_id, 4) AS story_key
FROM comments
