WITH split AS (
    SELECT doc_id,
           lang,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id,
           unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY doc_id
), stop_words AS (
    -- The commonest function words of each language.
    SELECT lang, unnest(string_split(listed, ' ')) AS word
    FROM (VALUES
        ('en', 'the of and to a in is that it for was on with as be by at this have from are not or'),
        ('de', 'der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch'),
        ('fr', 'de la le et les des en un une du est que qui pour dans au sur par pas avec il'),
        ('es', 'de la el que en y los las del se por un una con no para su es al lo como'),
        ('pl', 'w i z na się nie do to że a o jest jak po od ale co za przez dla tak oraz')
    ) AS lists(lang, listed)
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words
    FROM (SELECT doc_id, lang, lower(unnest(words)) AS word FROM split) JOIN stop_words USING (lang, word)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           CASE WHEN lang IN (SELECT lang FROM stop_words) THEN coalesce(n_stop_words, 0) END AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *,
           concat_ws(
               ',',
               CASE WHEN n_words < 50 THEN 'too_short' END,
               CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
               CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
               CASE WHEN 100 * n_stop_words < 3 * n_words THEN 'few_stop_words' END,
               CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words' END,
               CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
               CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'bullet_lines' END,
               CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'cut_off_lines' END
           ) AS reasons
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       reasons = '' AS kept,
       reasons
FROM judged
