"""Reference SQL (DuckDB dialect) for the named queries in ``catalog``.

Each constant states, in plain SQL over the landed tables registered as views
under their own names, what the query of the same name returns. The test
suite runs them in DuckDB and compares the results with the Spark queries.
They are tests of meaning, not an execution path: nothing in the library
runs them.
"""

from __future__ import annotations

# Lines as loaded: one per distinct (path, offset) of visible files (base name
# not starting with '_' or '.'), a leading byte-order mark dropped from
# offset 0, documents named by cutting the last 14 characters of the base name.
LOADED = r"""
loaded AS (
  SELECT path, "offset", landed,
         regexp_extract(path, '[^/]*$') AS file_name,
         CASE WHEN "offset" = 0 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text
  FROM (SELECT DISTINCT path, "offset", text, landed FROM corpus_lines)
  WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
),
named AS (
  SELECT *, left(file_name, length(file_name) - 14) AS doc FROM loaded
),
tokens AS (
  SELECT doc, file_name, path, "offset", landed,
         unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS term
  FROM named
)"""

# Counts, statistics and rendered postings over a ``tokens(doc, term)`` relation.
INDEX = r"""
tf AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc),
stats AS (
  SELECT term, CAST(sum(tf) AS BIGINT) AS cf, count(*) AS df,
         CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf,
         string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS postings,
         string_agg(chr(10) || chr(9) || '<' || doc || ',' || tf || '>;', '' ORDER BY doc) AS report_postings
  FROM tf GROUP BY term
),
rendered AS (
  SELECT *,
         printf('%.2f', avg_tf) AS half_even,
         printf('%d.%02d', ((200 * cf + df) // (2 * df)) // 100, ((200 * cf + df) // (2 * df)) % 100) AS half_up
  FROM stats
)"""

# The documents table as a corpus: doc is the decimal doc_id.
DOCUMENT_TOKENS = r"""
tokens AS (
  SELECT CAST(doc_id AS VARCHAR) AS doc,
         unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS term
  FROM documents
)"""

# The report job's filters: ASCII-led words (unless they hold U+0085, U+2028 or
# U+2029) and the 29 built-in kana; documents named by whole file names.
REPORT_TOKEN_FILTER = r"""
NOT regexp_full_match(term, '[0-9a-zA-Z][^\x{85}\x{2028}\x{2029}]*')"""

KANA_STOP_LIST = (
    "('プ','フ','ハ','ネ','ヌ','ツ','チ','ゼ','シ','ザ','サ','ゲ','ケ','イ','ィ',"
    "'ァ','は','ね','ぬ','に','な','つ','ち','そ','せ','ず','し','ぃ','ぁ')"
)

REPORT_TOKENS = (
    r"""
report_tokens AS (
  SELECT file_name AS doc, term FROM tokens
  WHERE"""
    + REPORT_TOKEN_FILTER
    + """ AND term NOT IN """
    + KANA_STOP_LIST
    + """
)"""
)

# Current cells of the term table: the newest version of each cell.
CURRENT_CELLS = r"""
current_cells AS (
  SELECT row_key, family, qualifier, arg_max(value, ts) AS value, max(ts) AS ts
  FROM term_cells GROUP BY row_key, family, qualifier
)"""

# Java's shortest double notation for a double column X: plain when
# 0.001 <= |X| < 1e7 or X = 0, otherwise d.dddE<exp> with the shortest digits.
JAVA_DOUBLE = r"""
CASE WHEN X = 0 OR (abs(X) >= 0.001 AND abs(X) < 1e7) THEN CAST(X AS VARCHAR)
ELSE (CASE WHEN X < 0 THEN '-' ELSE '' END)
  || left(rtrim(ltrim(replace(split_part(CAST(abs(X) AS VARCHAR), 'e', 1), '.', ''), '0'), '0'), 1) || '.'
  || coalesce(nullif(substr(rtrim(ltrim(replace(split_part(CAST(abs(X) AS VARCHAR), 'e', 1), '.', ''), '0'), '0'), 2), ''), '0')
  || 'E' || CAST(CASE
       WHEN contains(CAST(abs(X) AS VARCHAR), 'e') THEN CAST(split_part(CAST(abs(X) AS VARCHAR), 'e', 2) AS INTEGER)
       WHEN abs(X) >= 1 THEN position('.' IN CAST(abs(X) AS VARCHAR)) - 2
       ELSE -(length(substr(CAST(abs(X) AS VARCHAR), 3)) - length(ltrim(substr(CAST(abs(X) AS VARCHAR), 3), '0'))) - 1
     END AS VARCHAR)
END"""

TOKEN_OCCURRENCES = "WITH" + LOADED + "\nSELECT path, \"offset\", term FROM tokens"

TERM_FREQUENCY = "WITH" + LOADED + "," + INDEX + "\nSELECT term, doc, tf FROM tf"

TERM_STATISTICS = "WITH" + LOADED + "," + INDEX + "\nSELECT term, cf, df, avg_tf FROM stats"

DOC_NAMES = r"""
SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name,
       left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 14) AS doc,
       regexp_extract(path, '[^/]*$') AS report_doc
FROM corpus_lines
WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')"""

CORPUS_LOAD = "WITH" + LOADED + "\nSELECT doc, path, \"offset\", text FROM named"

CORPUS_QUARANTINE = r"""
SELECT path, "offset", landed, 'hidden' AS reason FROM corpus_lines
WHERE left(regexp_extract(path, '[^/]*$'), 1) IN ('_', '.')
UNION ALL
SELECT path, "offset", landed, 'copy' AS reason FROM (
  SELECT path, "offset", landed, row_number() OVER (PARTITION BY path, "offset") AS n FROM corpus_lines
  WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
) WHERE n > 1"""

FILTERED_TERM_STATISTICS = (
    "WITH"
    + LOADED
    + ","
    + REPORT_TOKENS
    + r""",
tf AS (SELECT term, doc, count(*) AS tf FROM report_tokens GROUP BY term, doc)
SELECT term, CAST(sum(tf) AS BIGINT) AS cf, count(*) AS df, CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf
FROM tf GROUP BY term"""
)

DOCUMENTS_INDEX_ENTRIES = "WITH" + DOCUMENT_TOKENS + "," + INDEX + "\nSELECT term, cf, df, avg_tf, postings FROM stats"

INDEX_LINE = "term || chr(9) || half_even || ',' || chr(9) || postings"

REPORT_LINE = (
    "term || chr(9) || report_postings || chr(10) || chr(9) || '[total=' || cf || '/' || df"
    " || ',average=' || half_up || '].'"
)

DOCUMENTS_INDEX_JOB = "WITH" + DOCUMENT_TOKENS + "," + INDEX + f"\nSELECT term, {INDEX_LINE} AS line FROM rendered"

INDEX_JOB = "WITH" + LOADED + "," + INDEX + f"\nSELECT term, {INDEX_LINE} AS line FROM rendered"


def _report_sql(tokens: str, stop_filter: str) -> str:
    return (
        "WITH"
        + tokens
        + r""",
filtered AS (SELECT doc, term FROM report_source WHERE"""
        + REPORT_TOKEN_FILTER
        + " AND "
        + stop_filter
        + r"""),
tf AS (SELECT term, doc, count(*) AS tf FROM filtered GROUP BY term, doc),
stats AS (
  SELECT term, CAST(sum(tf) AS BIGINT) AS cf, count(*) AS df,
         string_agg(chr(10) || chr(9) || '<' || doc || ',' || tf || '>;', '' ORDER BY doc) AS report_postings
  FROM tf GROUP BY term
),
rendered AS (
  SELECT *, printf('%d.%02d', ((200 * cf + df) // (2 * df)) // 100, ((200 * cf + df) // (2 * df)) % 100) AS half_up
  FROM stats
)
SELECT term, """
        + REPORT_LINE
        + " AS line FROM rendered"
    )


REPORT_JOB = _report_sql(
    LOADED + ",\nreport_source AS (SELECT file_name AS doc, term FROM tokens)", "term NOT IN " + KANA_STOP_LIST
)

REPORT_JOB_STOP_LIST = _report_sql(
    LOADED + ",\nreport_source AS (SELECT file_name AS doc, term FROM tokens)",
    "term NOT IN (SELECT term FROM stop_terms WHERE list_name = 'punct')",
)

DOCUMENTS_REPORT_JOB = _report_sql(
    DOCUMENT_TOKENS + ",\nreport_source AS (SELECT doc, term FROM tokens)", "term NOT IN " + KANA_STOP_LIST
)

TABLE_REBUILD_JOB = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + "\nSELECT term AS row_key, 'properties' AS family, 'frequent' AS qualifier, "
    + JAVA_DOUBLE.replace("X", "avg_tf")
    + " AS value FROM stats"
)

TERM_TABLE_CURRENT = "WITH" + CURRENT_CELLS + "\nSELECT row_key, family, qualifier, value, ts FROM current_cells"

CELL_FREQUENCIES = (
    "WITH"
    + CURRENT_CELLS
    + "\nSELECT row_key, qualifier, CAST(trim(value) AS DOUBLE) AS frequency FROM current_cells"
    + " WHERE family = 'properties'"
)


def _export_sql(family: str) -> str:
    number = "CAST(trim(value) AS DOUBLE)"
    return (
        "WITH"
        + CURRENT_CELLS
        + "\nSELECT row_key, qualifier, row_key || chr(9) || "
        + JAVA_DOUBLE.replace("X", number)
        + f" AS line FROM current_cells WHERE family = '{family}'"
    )


EXPORT_JOB = _export_sql("value")

EXPORT_PROPERTIES_JOB = _export_sql("properties")

TERM_TABLE_UPSERT = (
    "WITH"
    + CURRENT_CELLS
    + ","
    + LOADED
    + ","
    + INDEX
    + r""",
fresh AS (SELECT term AS row_key, 'value' AS family, 'num' AS qualifier, printf('%.2f', avg_tf) AS value FROM stats)
SELECT row_key, family, qualifier, value FROM current_cells c
WHERE NOT (family = 'value' AND qualifier = 'num' AND row_key IN (SELECT row_key FROM fresh))
UNION ALL
SELECT row_key, family, qualifier, value FROM fresh"""
)

TERM_TABLE_UNPARSABLE_CELLS = (
    "WITH"
    + CURRENT_CELLS
    + r"""
SELECT row_key, family, qualifier, value FROM current_cells
WHERE NOT regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"""
)

INDEX_THEN_EXPORT = (
    "WITH"
    + CURRENT_CELLS
    + ","
    + LOADED
    + ","
    + INDEX
    + r""",
fresh AS (SELECT term AS row_key, 'value' AS family, 'num' AS qualifier, printf('%.2f', avg_tf) AS value FROM stats),
upserted AS (
  SELECT row_key, family, qualifier, value FROM current_cells
  WHERE NOT (family = 'value' AND qualifier = 'num' AND row_key IN (SELECT row_key FROM fresh))
  UNION ALL
  SELECT row_key, family, qualifier, value FROM fresh
)
SELECT row_key, qualifier, row_key || chr(9) || """
    + JAVA_DOUBLE.replace("X", "CAST(trim(value) AS DOUBLE)")
    + " AS line FROM upserted WHERE family = 'value'"
)

REBUILD_THEN_EXPORT = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + "\nSELECT term AS row_key, 'frequent' AS qualifier, term || chr(9) || "
    + JAVA_DOUBLE.replace("X", "avg_tf")
    + " AS line FROM stats"
)

INCREMENTAL_INDEX_MERGE = TERM_STATISTICS

CORPUS_PROFILE = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r"""
SELECT (SELECT count(DISTINCT doc) FROM named) AS documents,
       (SELECT count(*) FROM named) AS lines,
       (SELECT coalesce(sum(cf), 0) FROM stats)::BIGINT AS tokens,
       (SELECT coalesce(sum(df), 0) FROM stats)::BIGINT AS postings,
       (SELECT count(*) FROM stats) AS distinct_terms,
       (SELECT coalesce(max(df), 0) FROM stats) AS max_df"""
)

DOCUMENT_LENGTHS = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r"""
SELECT n.doc, count(DISTINCT n.path) AS files, count(*) AS lines,
       coalesce((SELECT sum(tf) FROM tf WHERE tf.doc = n.doc), 0)::BIGINT AS tokens,
       coalesce((SELECT count(*) FROM tf WHERE tf.doc = n.doc), 0) AS distinct_terms
FROM named n GROUP BY n.doc"""
)

TOP_TERMS_BY_DF = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r"""
SELECT term, df, cf, rank FROM (
  SELECT term, df, cf, CAST(row_number() OVER (ORDER BY df DESC, cf DESC, term ASC) AS INTEGER) AS rank FROM stats
) WHERE rank <= 100"""
)

DF_HISTOGRAM = "WITH" + LOADED + "," + INDEX + "\nSELECT df, count(*) AS terms FROM stats GROUP BY df"

DOCUMENT_EXCLUSIVE_TERMS = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r""",
exclusive AS (
  SELECT tf.doc, count(*) AS n, sum(tf.tf) AS occurrences
  FROM tf JOIN stats USING (term) WHERE stats.df = 1 GROUP BY tf.doc
)
SELECT d.doc, coalesce(e.n, 0) AS exclusive_terms, coalesce(e.occurrences, 0)::BIGINT AS exclusive_tokens
FROM (SELECT DISTINCT doc FROM named) d LEFT JOIN exclusive e USING (doc)"""
)

DOCUMENT_MERGE_AUDIT = (
    "WITH"
    + LOADED
    + r"""
SELECT doc, list(DISTINCT path ORDER BY path) AS paths, count(*) AS lines
FROM named GROUP BY doc HAVING count(DISTINCT path) >= 2"""
)

REDELIVERED_LINES_AUDIT = r"""
SELECT path, count(*) AS rows, count(DISTINCT "offset") AS distinct_lines,
       count(*) - count(DISTINCT "offset") AS extra_rows
FROM corpus_lines GROUP BY path HAVING count(*) > count(DISTINCT "offset")"""

IDLE_FILES = r"""
SELECT path, CASE WHEN left(regexp_extract(path, '[^/]*$'), 1) IN ('_', '.') THEN 'hidden' ELSE 'empty' END AS reason
FROM corpus_files
WHERE left(regexp_extract(path, '[^/]*$'), 1) IN ('_', '.')
   OR path NOT IN (SELECT DISTINCT path FROM corpus_lines)"""

ROUNDING_MODE_AUDIT = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + "\nSELECT term, cf, df, half_even AS index_avg, half_up AS report_avg FROM rendered WHERE half_even <> half_up"
)

INDEX_TERM_ORDER = (
    "WITH"
    + LOADED
    + r"""
SELECT term, row_number() OVER (ORDER BY term || '#') AS position FROM (SELECT DISTINCT term FROM tokens)"""
)

STOP_LIST_EFFECT = (
    "WITH"
    + LOADED
    + r""",
counts AS (SELECT term, count(*) AS n FROM tokens GROUP BY term),
entries AS (SELECT DISTINCT list_name, term FROM stop_terms)
SELECT e.list_name, count(*) AS entries,
       coalesce(sum(c.n), 0)::BIGINT AS dropped_tokens, count(c.n) AS dropped_terms
FROM entries e LEFT JOIN counts c ON c.term = e.term
GROUP BY e.list_name"""
)

STALE_TERM_CELLS = (
    "WITH"
    + CURRENT_CELLS
    + ","
    + LOADED
    + r"""
SELECT row_key, value, ts FROM current_cells
WHERE family = 'value' AND qualifier = 'num' AND row_key NOT IN (SELECT DISTINCT term FROM tokens)"""
)

TERM_TABLE_DRIFT = (
    "WITH"
    + CURRENT_CELLS
    + ","
    + LOADED
    + ","
    + INDEX
    + r"""
SELECT c.row_key, TRY_CAST(trim(c.value) AS DOUBLE) AS stored, CAST(printf('%.2f', s.avg_tf) AS DOUBLE) AS fresh,
       TRY_CAST(trim(c.value) AS DOUBLE) <> CAST(printf('%.2f', s.avg_tf) AS DOUBLE) AS changed
FROM current_cells c JOIN stats s ON s.term = c.row_key
WHERE c.family = 'value' AND c.qualifier = 'num'"""
)

REPLAY_DAILY_UPSERTS = (
    "WITH"
    + CURRENT_CELLS
    + ","
    + LOADED
    + r""",
day_tf AS (
  SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS day, term, doc, count(*) AS tf FROM tokens GROUP BY ALL
),
day_stats AS (
  SELECT day, term, CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf FROM day_tf GROUP BY day, term
),
last_day AS (
  SELECT term AS row_key, 'value' AS family, 'num' AS qualifier, printf('%.2f', arg_max(avg_tf, day)) AS value
  FROM day_stats GROUP BY term
)
SELECT row_key, family, qualifier, value FROM current_cells
WHERE NOT (family = 'value' AND qualifier = 'num' AND row_key IN (SELECT row_key FROM last_day))
UNION ALL
SELECT row_key, family, qualifier, value FROM last_day"""
)

DAILY_LANDING_VOLUME = (
    "WITH"
    + LOADED
    + r"""
SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT path) AS files, count(*) AS lines,
       sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')))::BIGINT AS tokens
FROM loaded GROUP BY 1"""
)

DAILY_NEW_TERMS = (
    "WITH"
    + LOADED
    + r"""
SELECT first_day AS day, count(*) AS new_terms FROM (
  SELECT term, min(CAST(landed AT TIME ZONE 'UTC' AS DATE)) AS first_day FROM tokens GROUP BY term
) GROUP BY first_day"""
)

LATE_FILE_ARRIVALS = r"""
SELECT path, modified, landed, (epoch_us(landed) - epoch_us(modified)) / 3600000000.0 AS lag_hours
FROM corpus_files
WHERE landed IS NOT NULL AND epoch_us(landed) - epoch_us(modified) > 24 * 3600000000"""

INDEX_RECORD_SIZES = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + "\nSELECT term, df, CAST(octet_length(encode(" + INDEX_LINE + ")) AS BIGINT) AS record_bytes FROM rendered"
)

COLLECTION_FREQUENCY = "WITH" + LOADED + "," + INDEX + "\nSELECT term, cf FROM stats"

DOCUMENT_FREQUENCY = "WITH" + LOADED + "," + INDEX + "\nSELECT term, df FROM stats"

AVERAGE_FREQUENCY = "WITH" + LOADED + "," + INDEX + "\nSELECT term, avg_tf FROM stats"

DROP_ASCII_TERMS = "WITH" + LOADED + '\nSELECT path, "offset", term FROM tokens WHERE' + REPORT_TOKEN_FILTER

DROP_STOP_TERMS = "WITH" + LOADED + '\nSELECT path, "offset", term FROM tokens WHERE term NOT IN ' + KANA_STOP_LIST

INDEX_LINES = INDEX_JOB

REPORT_LINES = REPORT_JOB

EXPORT_LINES = EXPORT_JOB

DOCUMENT_KEYWORDS = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r"""
SELECT doc, CAST(rank AS INTEGER) AS rank, term, tf, score
FROM (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY score DESC, term) AS rank
  FROM (
    SELECT doc, term, tf, round(tf * ln((SELECT count(DISTINCT doc) FROM tf) / df), 6) AS score
    FROM tf JOIN stats USING (term)
  )
)
WHERE rank <= 10"""
)

RANKED_SEARCH = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r""",
lengths AS (SELECT doc, sum(tf) AS len FROM tf GROUP BY doc),
sizes AS (SELECT count(*) AS n, avg(len) AS mean FROM lengths),
scored AS (
  SELECT list_name AS query, doc,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM (SELECT DISTINCT list_name, term FROM stop_terms)
  JOIN tf USING (term) JOIN stats USING (term) JOIN lengths USING (doc), sizes
  GROUP BY list_name, doc
)
SELECT query, CAST(rank AS INTEGER) AS rank, doc, score
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc) AS rank FROM scored)
WHERE rank <= 10"""
)

COLLOCATIONS = (
    "WITH"
    + LOADED
    + r""",
split AS (SELECT regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS words FROM named),
places AS (SELECT words, unnest(range(1, len(words))) AS i FROM split),
counts AS (
  SELECT words[i] AS first_term, words[i + 1] AS second_term, count(*) AS pairs FROM places GROUP BY 1, 2
),
totals AS (
  SELECT *, sum(pairs) OVER () AS n,
         sum(pairs) OVER (PARTITION BY first_term) AS f,
         sum(pairs) OVER (PARTITION BY second_term) AS s
  FROM counts
)
SELECT first_term, second_term, pairs, ln(CAST(pairs AS DOUBLE) * n / (CAST(f AS DOUBLE) * s)) AS pmi
FROM totals WHERE pairs >= 5"""
)

INDEX_WITHDRAWAL = (
    "WITH"
    + LOADED
    + r""",
counted AS (
  SELECT term, doc, starts_with(path, 'landing/shared/') OR starts_with(path, 'mirror/') AS withdrawn FROM tokens
)
SELECT term, count(*) AS cf, count(DISTINCT doc) AS df,
       count(*) FILTER (NOT withdrawn) AS cf_left,
       count(DISTINCT doc) FILTER (NOT withdrawn) AS df_left
FROM counted GROUP BY term HAVING bool_or(withdrawn)"""
)

# Records as index_job writes them, each followed by one line feed, in record order.
INDEX_LOOKUP = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + f""",
records AS (SELECT term, octet_length(encode({INDEX_LINE})) + 1 AS bytes FROM rendered)
SELECT term, coalesce(sum(bytes) OVER (ORDER BY term || '#' ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS start,
       bytes::BIGINT AS bytes
FROM records"""
)

RELATED_DOCUMENTS = (
    "WITH"
    + LOADED
    + ","
    + INDEX
    + r""",
weights AS (
  SELECT doc, term, tf * ln((SELECT count(DISTINCT doc) FROM tf) / df) AS weight FROM tf JOIN stats USING (term)
),
lengths AS (
  SELECT doc, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY doc HAVING length > 0
),
scores AS (
  SELECT a.doc, b.doc AS related, round(sum(a.weight * b.weight) / any_value(m.length * n.length), 6) AS score
  FROM weights a JOIN weights b ON a.term = b.term AND a.doc <> b.doc
  JOIN lengths m ON m.doc = a.doc JOIN lengths n ON n.doc = b.doc
  GROUP BY a.doc, b.doc
)
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, related) AS INTEGER) AS rank, related, score
FROM scores WHERE score > 0
QUALIFY rank <= 5"""
)

# Every run of 8 words of an item (all its words, if fewer) is searched in the
# words of each document, joined by single spaces.
BENCHMARK_LEAKS = r"""
WITH items AS (
  SELECT item_id, regexp_extract_all(lower(coalesce(min(text), '')), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM benchmark GROUP BY item_id
),
runs AS (
  SELECT item_id, len(words) AS size, least(8, len(words)) AS length, unnest(range(len(words) - least(8, len(words)) + 1)) AS start, words
  FROM items WHERE len(words) > 0
),
texts AS (
  SELECT doc_id, ' ' || array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'), ' ') || ' ' AS text
  FROM documents WHERE doc_id IS NOT NULL AND text IS NOT NULL
),
held AS (
  SELECT DISTINCT item_id, doc_id, size, unnest(range(start, start + length)) AS place
  FROM runs JOIN texts ON contains(texts.text, ' ' || array_to_string(words[start + 1 : start + length], ' ') || ' ')
),
shares AS (
  SELECT item_id, doc_id, count(*) / any_value(size) AS share FROM held GROUP BY item_id, doc_id
)
SELECT items.item_id, count(share) AS documents, count(*) FILTER (share = 1) AS whole_documents, coalesce(max(share), 0) AS top_share
FROM items LEFT JOIN shares ON items.item_id IS NOT DISTINCT FROM shares.item_id
GROUP BY items.item_id"""
