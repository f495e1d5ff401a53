-- Unigrams, then bigrams, then trigrams of each comment in one list.
-- Text rules: lower-case; cut each http(s) URL with the rest of its line and the line breaks
-- after it; line feeds and tabs to spaces; drop punctuation that opens a word (after a space
-- or at the start).  Tokens: a word with at most one inner punctuation mark, or a clause mark.
WITH cleaned AS (
    SELECT id, retrieved_on,
        regexp_replace(
        translate(regexp_replace(lower(body), 'https?://[^\n]*[\r\n]*', '', 'g'),
                  chr(10) || chr(9), '  '),
        '(^| )[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]+([\p{L}\p{N}_])', '\1\2', 'g') AS cleaned
    FROM comments
), tokenized AS (
    SELECT id, retrieved_on, cleaned,
           coalesce(regexp_extract_all(cleaned, '[\p{L}\p{N}_]+[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~][\p{L}\p{N}_]+|[,.!?:;]|[\p{L}\p{N}_]+'), []::VARCHAR[]) AS tokens
    FROM cleaned
), marked AS (
    SELECT *, list_transform(tokens, lambda x: CASE WHEN x IN (',', '.', '!', '?', ':', ';', '_') THEN NULL ELSE x END)
              AS marked
    FROM tokenized
), forms AS (
    SELECT id, retrieved_on, cleaned, tokens,
           array_to_string(tokens, ' ') AS parsed,
           list_filter(tokens, lambda x: x NOT IN (',', '.', '!', '?', ':', ';', '_')) AS unigrams,
           list_filter(list_transform(range(1, len(marked)),
                                      lambda i: marked[i] || '_' || marked[i + 1]),
                       lambda x: x IS NOT NULL) AS bigrams,
           list_filter(list_transform(range(1, len(marked) - 1),
                                      lambda i: marked[i] || '_' || marked[i + 1] || '_' || marked[i + 2]),
                       lambda x: x IS NOT NULL) AS trigrams
    FROM marked
)
SELECT id, retrieved_on, list_concat(unigrams, bigrams, trigrams) AS grams FROM forms
