"""DuckDB statements for the corpus jobs whose result SQL can state. The tests compare the two."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row, place, word = lag(word) OVER (PARTITION BY row ORDER BY place) AS stutters,
           list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed),
repeated AS (SELECT row, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY row, eight) > 1),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, len(lines) - list_unique(lines) AS n_dup_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^0-9]+', '', 'g')) AS n_digits,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_upper,
           length(regexp_replace(body, '[^a-z]+', '', 'g')) AS n_lower,
           (SELECT count(DISTINCT covered) FROM (SELECT unnest(range(place, place + 8)) AS covered
                                                 FROM repeated WHERE repeated.row = texts.row)) AS n_repeat_words,
           (SELECT count(*) FROM windows WHERE windows.row = texts.row AND stutters) AS n_stutters,
           len([word FOR word IN regexp_extract_all(lower(body), '[\pL\pN]+') IF word IN (
               'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'dickhead', 'disgusting', 'dumb', 'dumbass', 'fuck',
               'fucking', 'idiot', 'idiots', 'imbecile', 'jerk', 'loser', 'losers', 'moron', 'morons', 'pathetic',
               'scum', 'scumbag', 'shit', 'slut', 'stupid', 'trash', 'whore', 'worthless')]) AS n_insults
    FROM texts),
judged AS (
    SELECT *, (n_words < 20)::BIGINT + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT + 8 * (10 * n_dup_lines > 3 * n_lines)::INT
        + 16 * (n_upper > n_lower AND 4 * n_upper > word_chars)::INT + 32 * (5 * n_stutters > n_words)::INT
        + 64 * (word_chars < 2 * n_words OR word_chars > 20 * n_words)::INT + 128 * (5 * n_digits > 4 * word_chars)::INT
        + 256 * (n_insults >= 2 AND 200 * n_insults > n_words)::INT AS failures
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines::BIGINT AS n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed, failures = 0 AS kept, failures, 3 AS policy_version
FROM judged
"""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
addresses AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest,
           translate(regexp_extract(rest, '^[^/?#]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path
    FROM pages)
SELECT page_id, a.host, a.path, winner.rule, coalesce(winner.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, verdict FROM rules r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1) winner ON true
"""
