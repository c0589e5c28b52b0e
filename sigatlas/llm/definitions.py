"""DuckDB SQL definitions of the corpus queries that can be fully expressed in SQL."""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, site, folder) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), addresses AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decided AS (
    SELECT DISTINCT ON (host, path) host, path, site || folder AS rule, verdict
    FROM addresses JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    ORDER BY length(site || folder) DESC
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN decided USING (host, path)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS text_no,
        * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), items AS (
    SELECT text_no, item_id, least(len(words), 13) AS width FROM texts WHERE is_item
), windows AS (
    SELECT text_no, start, width, string_agg(word, ' ') OVER (
        PARTITION BY text_no, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM
        (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
        (SELECT DISTINCT width FROM items WHERE width > 0)
    QUALIFY start + width - 1 <= max(start) OVER (PARTITION BY text_no, width)
), hit_words AS (
    SELECT text_no, item_id, unnest(range(start, start + width)) AS place
    FROM windows
    JOIN (SELECT item_id, width, passage FROM items JOIN windows USING (text_no, width))
        USING (width, passage)
), measured AS (
    SELECT
        any_value(doc_id) AS doc_id,
        any_value(len(words)) AS n_words,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT hit.item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT hit.item_id, ',' ORDER BY hit.item_id), ''))
            AS items_sha256
    FROM texts LEFT JOIN hit_words AS hit USING (text_no)
    WHERE NOT is_item
    GROUP BY text_no
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM measured
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), runs AS (
    SELECT lang, unnest([words[i : i + 2] FOR i IN generate_series(1, len(words))]) AS run
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, run[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(generate_series(1, len(run))) AS size FROM runs)
    GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT DISTINCT ON (whole.lang, whole.words)
        whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    ORDER BY score, k
), enclosed AS (
    SELECT lang, words, max(f) AS longer
    FROM (SELECT lang, f, unnest([words[:2], words[2:]]) AS words FROM counts WHERE len(words) = 3)
    GROUP BY ALL
), kept AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM cuts
    JOIN (SELECT lang, count(*) AS n FROM runs GROUP BY lang) USING (lang)
    LEFT JOIN enclosed USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 50 * a
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    * EXCLUDE (lang)
FROM kept QUALIFY rank <= 2000
"""
