"""Simple DuckDB reference queries used to validate the corpus jobs that can be expressed in SQL."""

from obscube.llm.quality_rules import RULES

URL_VERDICTS = """
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, verdict
    FROM (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                 ('com', '/fr/', 'allow'), ('com', '/de/', 'block')) AS rules (domain, prefix, verdict)
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC LIMIT 1) ON true"""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW along AS (PARTITION BY row ORDER BY place)),
repeats AS (
    SELECT row, count(DISTINCT covered) AS n_repeat_words FROM (
        SELECT row, unnest([place, place + 1, place + 2]) AS covered FROM (
            FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, three) > 1))
    GROUP BY row),
counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{Lu}')) AS capitals, len(regexp_extract_all(text, '[0-9]')) AS digits,
           len(regexp_extract_all(text, '!')) AS exclamations,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]'))) AS bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \r]*$'))) AS teasers
    FROM split LEFT JOIN repeats USING (row))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules = 0 AS kept, failed_rules
FROM (
    SELECT *, (if(n_words < 50, 1, 0)
               + if(100 * n_repeat_words > 50 * n_words, 2, 0)
               + if(4 * n_symbols > n_words, 4, 0)
               + if(5 * n_dup_lines > 3 * n_lines, 8, 0)
               + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 16, 0)
               + if(5 * capitals > 2 * word_chars, 32, 0)
               + if(5 * digits > 2 * word_chars, 64, 0)
               + if(10 * exclamations > 3 * n_words, 128, 0)
               + if(n_lines >= 3 AND 10 * bullets > 9 * n_lines, 256, 0)
               + if(n_lines >= 3 AND 2 * teasers > n_lines, 512, 0))::BIGINT AS failed_rules
    FROM counted)"""

QUALITY_RULE_ABLATIONS = f"""
SELECT rule, true AS enforced, count(*) FILTER (failed_rules & bit > 0) AS failing_docs,
       count(*) FILTER (failed_rules = bit) AS decided_docs,
       coalesce(sum(n_words) FILTER (failed_rules = bit), 0)::BIGINT AS decided_words
FROM (SELECT unnest({list(RULES)}) AS rule, 1 << unnest(range({len(RULES)})) AS bit)
LEFT JOIN ({QUALITY_VERDICTS}) ON true GROUP BY rule"""

_TERMS = r"""regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH counted AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY ALL),
sized AS MATERIALIZED (
    SELECT doc_id, (50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER ())::BIGINT AS m
    FROM counted GROUP BY doc_id),
weighted AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM sized) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted GROUP BY term),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest(list_distinct({_TERMS})) AS term FROM benchmark)
    JOIN weighted USING (term) JOIN counted USING (term) JOIN sized USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50"""
