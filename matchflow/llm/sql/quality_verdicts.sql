WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([array_to_string(words[n + 1:n + 3], ' ') FOR n IN range(len(words) - 2)]) AS phrase
    FROM worded
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word_no FROM repeated) GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
           len(regexp_extract_all(line, '[[:space:]][|>/»·›•][[:space:]]')) AS bars,
           len(regexp_extract_all(line, '[!?]{2,}|[#*$%&|<>]+')) AS noise
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM worded)
), judged AS (
    SELECT doc_id, line, CASE
        WHEN length(line) <= 200 AND regexp_full_match(line,
                '(?i)\PL*(about us|back to top|contact us|home|log ?(in|out)|(main )?menu'
                || '|(next|previous)( page| post)?|read more|search|sign (in|out|up)'
                || '|skip to (main )?content)\PL*')
            OR bars > 1 AND n - bars <= 3 * (bars + 1) THEN 'navigation'
        WHEN length(line) <= 200 AND regexp_matches(line,
                '(?i)(^|[^\pL\pN_])(all rights reserved|alle rechte vorbehalten'
                || '|todos los derechos reservados|tous droits réservés'
                || '|(accept|uses?) (all |of )?cookies|(cookie|privacy) policy|enable javascript'
                || '|javascript is (disabled|required)|lorem ipsum'
                || '|share (this|on) (article|page|post|social media)|subscribe to our newsletter'
                || '|terms (and conditions|of service|of use))') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…؟।]["''”’»)\]]*([[:space:]]|$)|[。！？]')
            OR noise > 1 AND noise > n * 0.3::DOUBLE THEN 'punctuation'
    END AS broken
    FROM lines WHERE n > 0
), losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies,
           count(*) FILTER (broken = 'navigation') AS navigation,
           count(*) FILTER (broken = 'boilerplate') AS boilerplate,
           count(*) FILTER (broken = 'punctuation') AS punctuation,
           sum(length(line)) FILTER (broken IS NOT NULL) AS lost
    FROM judged GROUP BY doc_id
), counted AS (
    SELECT *, coalesce(lost, 0) / greatest(length(body), 1) AS lost_share
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.3 AS kept,
       coalesce(navigation, 0) AS n_navigation_lines,
       coalesce(boilerplate, 0) AS n_boilerplate_lines,
       coalesce(punctuation, 0) AS n_punctuation_lines, lost_share
FROM counted
