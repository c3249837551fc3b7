WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id, source AS host,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)),
                     lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
         len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
  FROM documents
), positions AS (
  SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts
), windows AS (
  SELECT row_id, first, string_agg(word, ' ') OVER eight AS words
  FROM positions
  WINDOW eight AS (PARTITION BY row_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
  QUALIFY first + 7 <= n_words
), repeated AS (
  SELECT row_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1
), covered AS (
  SELECT row_id, count(DISTINCT first + k) AS n FROM repeated, range(8) AS offsets(k) GROUP BY row_id
), measured AS (
  SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
         n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
         n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
         base_failed OR 2 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS failed
  FROM texts LEFT JOIN covered USING (row_id)
), hosts AS (
  SELECT host, count(*) AS n_docs, count(*) FILTER (failed) AS n_failed FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
  SELECT *, avg(n_failed / n_docs) OVER () AS mean, var_samp(n_failed / n_docs) OVER () AS variance,
         avg(1 / n_docs) OVER () AS noise
  FROM hosts
), rates AS (
  SELECT host,
         CASE WHEN variance IS NOT NULL AND mean > 0 AND mean < 1 AND noise < 1
              THEN greatest(1 / greatest((variance / (mean * (1 - mean)) - noise) / (1 - noise), 1 / 1001) - 1, 2)
              ELSE 2 END AS strength,
         (n_failed + mean * strength) / (n_docs + strength) AS rate
  FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR coalesce(rate > 0.5, false)) AS kept,
       host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
