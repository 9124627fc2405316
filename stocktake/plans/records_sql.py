"""DuckDB statements of what the bookmark, history, log and search jobs
return, over ``link_entries``, ``link_places``, ``clip_events``,
``log_messages`` and ``documents``."""

_LINKS = """
e AS (SELECT owner, id AS entry_id, fk, title, date_added FROM link_entries WHERE type = 1 AND title IS NOT NULL AND title <> ''),
j AS (SELECT e.owner, e.entry_id, e.title, e.date_added, p.url FROM e JOIN link_places p ON p.owner = e.owner AND p.id = e.fk)
"""

RESOLVE_LINKS = f"""
WITH {_LINKS}
SELECT owner, entry_id, CAST(row_number() OVER (PARTITION BY owner ORDER BY date_added DESC, entry_id) AS INTEGER) AS rank,
       title, url, title || ' - ' || url AS label
FROM j
"""

LINK_HOSTS_TOPK = f"""
WITH {_LINKS},
h AS (SELECT owner, lower(regexp_extract(url, '^https?://([^/?#]*)', 1)) AS host FROM j
      WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')),
c AS (SELECT owner, host, count(*) AS links FROM h GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY owner ORDER BY links DESC, host) AS INTEGER) AS rank FROM c)
SELECT owner, rank, host, links FROM r WHERE rank <= 5
"""

_STRIP = r"regexp_replace({x}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_PREVIEW = "replace(substr(text, 1, 50), chr(10), '<NEWLINE>') || CASE WHEN length(text) > 50 THEN '...' ELSE '' END"
_FIRST = f"""
c AS (SELECT owner, seq, {_STRIP.format(x='content')} AS text FROM clip_events WHERE action = 'copy'),
f AS (SELECT owner, text, min(seq) AS seq FROM c WHERE text <> '' GROUP BY owner, text)
"""

DEDUP_HISTORY = f"""
WITH {_FIRST}
SELECT owner, seq, row_number() OVER (PARTITION BY owner ORDER BY seq DESC) AS rank, text, {_PREVIEW} AS preview FROM f
"""

PURGE_HISTORY = """
WITH h AS (SELECT DISTINCT owner, seq, content FROM clip_events WHERE action = 'copy' AND content IS NOT NULL),
n AS (SELECT DISTINCT owner, content AS needle FROM clip_events WHERE action = 'delete' AND content IS NOT NULL AND content <> '')
SELECT owner, seq, content FROM h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.owner = h.owner AND contains(h.content, n.needle))
"""

CLIPBOARD_HISTORY_JOB = f"""
WITH {_FIRST},
n AS (SELECT DISTINCT owner, {_STRIP.format(x='content')} AS needle FROM clip_events WHERE action = 'delete'),
k AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.owner = f.owner AND n.needle <> '' AND contains(f.text, n.needle)))
SELECT owner, seq, row_number() OVER (PARTITION BY owner ORDER BY seq DESC) AS rank, text, {_PREVIEW} AS preview FROM k
"""

_ICON = """CASE lower(level) WHEN 'warning' THEN '⚠' WHEN 'info' THEN 'ℹ' WHEN 'success' THEN '✓' WHEN 'failure' THEN '✗'
  WHEN 'error' THEN '✗' WHEN 'checking' THEN '⟳' WHEN 'debug' THEN '🐛' WHEN 'question' THEN '?' WHEN 'star' THEN '⭐'
  ELSE 'ℹ' END"""
_NINE = "('warning', 'info', 'success', 'failure', 'error', 'checking', 'debug', 'question', 'star')"

CLEAN_LOGS = rf"""
SELECT ts, host, lower(level) AS category, coalesce(lower(level) IN {_NINE}, false) AS valid,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S,%g') || ' - INFO - ' || {_ICON} || ' '
       || coalesce(regexp_replace(message, '\[[^\]]*\]', '', 'g'), '') AS line
FROM log_messages
"""

LOG_CATEGORY_COUNTS = f"""
SELECT host, lower(level) AS category, bool_or(coalesce(lower(level) IN {_NINE}, false)) AS valid, count(*) AS messages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM log_messages GROUP BY 1, 2
"""

SEARCH_CONTENT = "SELECT DISTINCT doc_id FROM documents WHERE text IS NOT NULL AND contains(text, 'the')"

ORACLES = {
    "clean_logs_stream": CLEAN_LOGS,
}
