"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

CONTAMINATION = r"""
WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE kind = 'item' AND len(words) > 0),
windows AS (
    SELECT kind, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded, lengths WHERE kind = 'document' OR n = least(len(words), 10)),
hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'),
found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE kind = 'document'
"""

URL_VERDICTS = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
