-- The ten documents that match each benchmark item best, from every term of every document.
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM frequencies GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS length FROM lengths
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequencies SEMI JOIN asked USING (term), corpus GROUP BY term, documents
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // length))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN frequencies USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
