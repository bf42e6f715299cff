"""DuckDB statements of what the queries with an exact result return. Tests compare the two."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[first:first + 12], ' ') AS phrase
    FROM worded, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS t(first)
    WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words))) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words))]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM passages JOIN windows USING (size, phrase), unnest(range(first, first + size)) AS t(place)
    GROUP BY doc_id
), postings AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM worded WHERE doc_id IS NOT NULL
), phrase_terms AS (
    SELECT phrase, size, unnest(string_split(phrase, ' ')) AS term, unnest(range(size)) AS step
    FROM (SELECT DISTINCT phrase, size FROM windows)
), rarest AS (
    SELECT phrase, term, step
    FROM phrase_terms LEFT JOIN (SELECT term, count(*) AS uses FROM postings GROUP BY term) USING (term)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY uses NULLS FIRST, step) = 1
), tolerated AS (
    SELECT doc_id, phrase, size, first, step, term, first + step + shift AS place
    FROM (SELECT doc_id, phrase, place - step AS first FROM rarest JOIN postings USING (term))
    JOIN phrase_terms USING (phrase), generate_series(-2, 2) AS t(shift)
), near_matches AS (
    SELECT doc_id, n_words, phrase, size, first
    FROM tolerated JOIN postings USING (doc_id, term, place)
    GROUP BY ALL HAVING count(DISTINCT step) = any_value(size)
), near AS (
    SELECT doc_id, count(DISTINCT place) AS n_near, count(DISTINCT item_id) AS n_near_items
    FROM near_matches JOIN windows USING (size, phrase), unnest(range(first, first + size)) AS t(place)
    WHERE place BETWEEN 1 AND n_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
    coalesce(n_near, 0) AS n_near, coalesce(n_near_items, 0) AS n_near_items
FROM worded LEFT JOIN hits USING (doc_id) LEFT JOIN near USING (doc_id)
WHERE doc_id IS NOT NULL
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1)::HUGEINT // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_no) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, count(doc_no) AS n,
        1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q
), sums AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
