-- The empty text, which no word can be, stands for the end token.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(lower_words, '')) AS token FROM ${document_words}
), counts AS (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
