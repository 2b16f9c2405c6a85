-- Every run of words of every document is compared with the benchmark's windows of that length.
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), numbered AS MATERIALIZED (
    SELECT * FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM numbered WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered WHERE NOT is_item
), runs AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + windows.width)) AS place
    FROM runs, (SELECT DISTINCT width FROM windows) AS widths, windows
    WHERE windows.width = widths.width AND phrase = array_to_string(run[1:widths.width], ' ')
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM numbered LEFT JOIN totals USING (row_no)
WHERE NOT is_item
