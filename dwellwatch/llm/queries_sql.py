"""DuckDB reference SQL for the exactly reproducible columns of the text queries. Not designed to scale."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BASE_LICENSE_MENTIONS = rf"""
WITH split AS (
    SELECT doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER
        (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS following
    FROM numbered),
phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')),
places AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(following, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(words)"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages),
rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block'))
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, if(host = '', 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""

_WORDS_CTE = r"""split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, n, string_agg(word, ' ') OVER
        (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS passage
    FROM numbered),
twice AS (
    SELECT doc_id, place FROM windows WHERE place + 3 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twice) GROUP BY doc_id),
lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines FROM split)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, string_agg(word, ' ') OVER
        (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered),
judged AS (
    SELECT *, place + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER
        (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def build_chat_digests_sql(conversations_table: str) -> str:
    """Build SQL that computes digests of each conversation's turns and assistant texts directly from its rows."""
    return f"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {conversations_table}),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learnt
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256
FROM joined"""


CHAT_DIGESTS = build_chat_digests_sql("conversations")


def build_spelling_variants_sql(occurrences_table: str) -> str:
    """Build SQL that groups spelling variants from a table with one row per `word` occurrence."""
    return f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM {occurrences_table} WHERE length(word) >= 6 GROUP BY 1 HAVING n >= 5),
gapped AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM gapped a JOIN gapped b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM gapped
    UNION SELECT rest, word FROM gapped),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON other = words.word GROUP BY 1),
forms AS (
    SELECT word, if(other_n >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""


SPELLING_VARIANTS = build_spelling_variants_sql(
    f"(SELECT unnest(regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), '[a-zÀ-ÿ]+')) AS word FROM documents)"
)

TOP_COLLOCATIONS = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array(translate(text, {_ASCII_LOWER_ARGS}), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
places AS (SELECT lang, unnest([words[i:i + 3] FOR i IN range(1, len(words) + 1)]) AS ahead FROM clauses),
counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM places) GROUP BY ALL HAVING f >= 30),
candidates AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1),
scored AS (
    SELECT c.lang, phrase, a, head.f AS l, rest.f AS r, (2000000::HUGEINT * a // (l::HUGEINT + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND 100 * longer.a >= 80 * scored.a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000"""

# The columns of `source_mix` that do not depend on random sampling.
SOURCE_TARGETS = r"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source),
sharing(per_weight) AS (
    SELECT 0::DOUBLE
    UNION SELECT (
        SELECT sum(if(per_weight * weight > 3 * source_size, -2, 1) * source_size)
            / sum(if(per_weight * weight > 3 * source_size, 0, weight))
        FROM sources)
    FROM sharing)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM sharing)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""
