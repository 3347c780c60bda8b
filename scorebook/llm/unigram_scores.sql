-- Each document's score under an add-one unigram model of the training documents. The empty word is the end mark.
WITH lowered AS (
    SELECT
        doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS word FROM lowered),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT
    doc_id, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    fsum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id
