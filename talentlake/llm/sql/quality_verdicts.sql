WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM placed WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), repeat_words AS (
    SELECT row_no, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed,
    NOT base_failed
        AND 10 * (strlen(array_to_string(lines, '')) - strlen(array_to_string(list_distinct(lines), '')))
            <= 3 * strlen(body)
        AND word_chars BETWEEN 3 * len(words) AND 10 * len(words)
        AND 10 * n_symbols <= len(words)
        AND 10 * len([1 FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) >= 8 * len(words)
        AND 10 * len(regexp_extract_all(body, '[A-Z]')) <= 3 * word_chars
        AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣●]')]) <= 9 * len(lines)
        AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) <= 3 * len(lines)
        AS kept
FROM docs LEFT JOIN repeat_words USING (row_no)
