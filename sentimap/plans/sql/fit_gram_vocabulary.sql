-- Grams in at least 5 labelled bags, at most 262,144 of them by total count.
-- Text rules: lower-case; cut each http(s) URL with the rest of its line and the line breaks
-- after it; line feeds and tabs to spaces; drop punctuation that opens a word (after a space
-- or at the start).  Tokens: a word with at most one inner punctuation mark, or a clause mark.
WITH cleaned AS (
    SELECT row_number() OVER () AS pair, l.Input_id, c.id, c.retrieved_on,
           l.labeldjt, l.labeldem, l.labelgop,
        regexp_replace(
        translate(regexp_replace(lower(c.body), 'https?://[^\n]*[\r\n]*', '', 'g'),
                  chr(10) || chr(9), '  '),
        '(^| )[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]+([\p{L}\p{N}_])', '\1\2', 'g') AS cleaned
    FROM comment_labels l JOIN comments c ON c.id = l.Input_id
), tokenized AS (
    SELECT pair, Input_id, id, retrieved_on, labeldjt, labeldem, labelgop, cleaned,
           coalesce(regexp_extract_all(cleaned, '[\p{L}\p{N}_]+[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~][\p{L}\p{N}_]+|[,.!?:;]|[\p{L}\p{N}_]+'), []::VARCHAR[]) AS tokens
    FROM cleaned
), marked AS (
    SELECT *, list_transform(tokens, lambda x: CASE WHEN x IN (',', '.', '!', '?', ':', ';', '_') THEN NULL ELSE x END)
              AS marked
    FROM tokenized
), forms AS (
    SELECT pair, Input_id, id, retrieved_on, labeldjt, labeldem, labelgop, tokens,
           array_to_string(tokens, ' ') AS parsed,
           list_filter(tokens, lambda x: x NOT IN (',', '.', '!', '?', ':', ';', '_')) AS unigrams,
           list_filter(list_transform(range(1, len(marked)),
                                      lambda i: marked[i] || '_' || marked[i + 1]),
                       lambda x: x IS NOT NULL) AS bigrams,
           list_filter(list_transform(range(1, len(marked) - 1),
                                      lambda i: marked[i] || '_' || marked[i + 1] || '_' || marked[i + 2]),
                       lambda x: x IS NOT NULL) AS trigrams
    FROM marked
), bags AS (
    SELECT pair, Input_id, labeldjt, labeldem, labelgop,
           list_concat(unigrams, bigrams, trigrams) AS grams
    FROM forms
), counts AS (
    SELECT term, count(DISTINCT pair) AS doc_count, count(*) AS total_count
    FROM (SELECT pair, unnest(grams) AS term FROM bags)
    GROUP BY term
), vocabulary AS (
    SELECT term, doc_count, total_count FROM counts WHERE doc_count >= 5
    QUALIFY row_number() OVER (ORDER BY total_count DESC, term) <= 262144
)
SELECT term, doc_count, total_count FROM vocabulary
