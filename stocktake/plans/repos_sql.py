"""DuckDB statements of what the repository jobs return, over
``repo_checks``, ``commit_log`` and ``file_listing``."""

_OUTCOME = """CASE WHEN exit_code IS NULL OR exit_code <> 0 THEN 'error'
     WHEN coalesce(contains(output, 'Already up to date'), false) THEN 'up to date' ELSE 'updated' END"""

_LATEST_STATUS = """
st AS (SELECT repo, checked_at, len(list_filter(string_split(coalesce(output, ''), chr(10)), lambda x: x <> '')) AS n
       FROM repo_checks WHERE command = 'status' AND exit_code = 0),
ls AS (SELECT repo, n FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY checked_at DESC, n DESC) AS rn FROM st) WHERE rn = 1)
"""

CLASSIFY_SYNCS = f"SELECT repo, checked_at, {_OUTCOME} AS outcome FROM repo_checks WHERE command = 'pull'"

CHANGE_STATUS = f"""
WITH r AS (SELECT DISTINCT repo FROM repo_checks), {_LATEST_STATUS},
p AS (SELECT r.repo, CAST(coalesce(ls.n, 0) AS BIGINT) AS changes FROM r LEFT JOIN ls USING (repo))
SELECT repo, changes, CASE WHEN changes = 0 THEN 'clean' ELSE CAST(changes AS VARCHAR) || ' changes' END AS label FROM p
UNION ALL
SELECT NULL, CAST(sum(changes) AS BIGINT), CASE WHEN max(changes) > 0 THEN 'dirty' ELSE 'clean' END FROM p
"""

_GATE = rf"""
r AS (SELECT DISTINCT repo FROM repo_checks), {_LATEST_STATUS},
present AS (SELECT DISTINCT path AS repo FROM file_listing WHERE kind = 'dir'),
big AS (SELECT DISTINCT path FROM file_listing WHERE kind = 'file' AND size > 50000000),
lg AS (SELECT r.repo, count(*) AS n FROM big JOIN r ON starts_with(big.path, r.repo || '/')
       WHERE NOT regexp_matches(substr(big.path, length(r.repo) + 2), '(^|/)\.git(/|$)') GROUP BY r.repo),
gate AS (SELECT r.repo,
       CASE WHEN p.repo IS NULL THEN 'not found' WHEN coalesce(lg.n, 0) > 0 THEN 'skipped (large files)'
            WHEN coalesce(ls.n, 0) = 0 THEN 'no changes' ELSE 'ready' END AS status,
       CAST(coalesce(lg.n, 0) AS BIGINT) AS large_files, CAST(coalesce(ls.n, 0) AS BIGINT) AS changes
FROM r LEFT JOIN present p ON p.repo = r.repo LEFT JOIN lg ON lg.repo = r.repo LEFT JOIN ls ON ls.repo = r.repo)
"""

COMMIT_GATE = f"WITH {_GATE} SELECT repo, status, large_files, changes FROM gate"

_HOURS = "CAST(floor((1706745600000000 - epoch_us(max(authored_at))) / 3600000000.0) AS BIGINT)"

STALENESS = f"SELECT repo, max(authored_at) AS last_commit, {_HOURS} AS hours FROM commit_log GROUP BY repo"

RECENT_COMMITS = """
WITH c AS (SELECT DISTINCT repo, commit_id, authored_at, subject FROM commit_log),
r AS (SELECT repo, CAST(row_number() OVER (PARTITION BY repo ORDER BY authored_at DESC, commit_id) AS INTEGER) AS rank,
             commit_id, authored_at, subject FROM c)
SELECT * FROM r WHERE rank <= 10
"""

_TAGS = """
c AS (SELECT DISTINCT repo, commit_id, authored_at, refs FROM commit_log),
t AS (SELECT DISTINCT repo, substr(ref, 6) AS tag, authored_at AS tagged_at
      FROM (SELECT repo, authored_at, unnest(refs) AS ref FROM c) WHERE starts_with(ref, 'tag: '))
"""
_TAG = r"^v?([0-9]+)\.([0-9]+)\.([0-9]+)"

NEXT_VERSIONS = f"""
WITH {_TAGS},
l AS (SELECT repo, tag FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY tagged_at DESC, tag DESC) AS rn FROM t) WHERE rn = 1),
r AS (SELECT DISTINCT repo FROM commit_log)
SELECT r.repo, l.tag AS latest_tag,
       CASE WHEN coalesce(regexp_matches(l.tag, '{_TAG}'), false)
            THEN 'v' || CAST(CAST(regexp_extract(l.tag, '{_TAG}', 1) AS HUGEINT) AS VARCHAR) || '.'
                     || CAST(CAST(regexp_extract(l.tag, '{_TAG}', 2) AS HUGEINT) + 1 AS VARCHAR) || '.0'
            ELSE 'v0.1.0' END AS next_version
FROM r LEFT JOIN l USING (repo)
"""

_TYPE = r"^([a-z]+)(\([^)]*\))?!?:"

RELEASE_NOTES = f"""
WITH {_TAGS},
cm AS (SELECT DISTINCT repo, commit_id, authored_at, subject FROM commit_log),
a AS (SELECT cm.repo, cm.subject,
             (SELECT t.tag FROM t WHERE t.repo = cm.repo AND t.tagged_at >= cm.authored_at ORDER BY t.tagged_at, t.tag LIMIT 1) AS rel
      FROM cm)
SELECT repo, coalesce(rel, 'unreleased') AS release,
       CASE WHEN regexp_matches(subject, '{_TYPE}') THEN regexp_extract(subject, '{_TYPE}', 1) ELSE 'other' END AS change_type,
       count(*) AS commits
FROM a GROUP BY 1, 2, 3
"""

REPO_HEALTH_REPORT = f"""
WITH {_GATE},
h AS (SELECT repo, {_HOURS} AS hours FROM commit_log GROUP BY repo),
pl AS (SELECT repo, checked_at, {_OUTCOME} AS outcome FROM repo_checks WHERE command = 'pull'),
lp AS (SELECT repo, outcome FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY checked_at DESC,
        CASE outcome WHEN 'error' THEN 3 WHEN 'updated' THEN 2 ELSE 1 END DESC) AS rn FROM pl) WHERE rn = 1)
SELECT gate.repo, gate.status AS gate_status, gate.changes, h.hours, lp.outcome AS last_pull
FROM gate LEFT JOIN h ON h.repo = gate.repo LEFT JOIN lp ON lp.repo = gate.repo
"""

COMMIT_ACTIVITY_DAILY = """
WITH c AS (SELECT DISTINCT repo, commit_id, authored_at, author FROM commit_log)
SELECT repo, CAST(authored_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS commits, count(DISTINCT author) AS authors
FROM c GROUP BY 1, 2
"""

APPROX_DISTINCT_AUTHORS = """
SELECT repo, count(*) AS commits, count(DISTINCT author) AS approx_authors
FROM (SELECT DISTINCT repo, commit_id, author FROM commit_log) GROUP BY repo
"""

INGEST_COMMIT_LOG = """
SELECT repo, commit_id, max(authored_at) AS authored_at, max(author) AS author,
       list_sort(list_distinct(flatten(list(refs)))) AS refs, max(subject) AS subject
FROM commit_log GROUP BY repo, commit_id
"""

LATEST_REPO_STATE = f"""
WITH st AS (SELECT repo, checked_at, len(list_filter(string_split(coalesce(output, ''), chr(10)), lambda x: x <> '')) AS n
            FROM repo_checks WHERE command = 'status' AND exit_code = 0),
ls AS (SELECT repo, checked_at AS status_at, CAST(n AS BIGINT) AS changes
       FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY checked_at DESC, n DESC) AS rn FROM st) WHERE rn = 1),
pl AS (SELECT repo, checked_at, {_OUTCOME} AS outcome FROM repo_checks WHERE command = 'pull'),
lp AS (SELECT repo, checked_at AS pull_at, outcome AS pull_outcome FROM (SELECT *, row_number() OVER (PARTITION BY repo
        ORDER BY checked_at DESC, CASE outcome WHEN 'error' THEN 3 WHEN 'updated' THEN 2 ELSE 1 END DESC) AS rn FROM pl) WHERE rn = 1),
r AS (SELECT DISTINCT repo FROM (SELECT repo FROM ls UNION SELECT repo FROM lp))
SELECT r.repo, ls.status_at, ls.changes, lp.pull_at, lp.pull_outcome FROM r LEFT JOIN ls USING (repo) LEFT JOIN lp USING (repo)
"""

FAILING_SYNCS = f"""
WITH p AS (SELECT *, {_OUTCOME} = 'error' AS failed FROM (SELECT DISTINCT * FROM repo_checks WHERE command = 'pull')),
n AS (SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY repo ORDER BY checked_at DESC, failed DESC ROWS UNBOUNDED PRECEDING) AS later_ok,
      max(checked_at) FILTER (NOT failed) OVER (PARTITION BY repo) AS last_success FROM p)
SELECT repo, count(*) AS failures, min(checked_at) AS failing_since, max(checked_at) AS last_failure, max(last_success) AS last_success
FROM n WHERE later_ok = 0 GROUP BY repo"""

ORACLES = {
    "failing_syncs": FAILING_SYNCS,
    "classify_syncs": CLASSIFY_SYNCS,
    "sync_stream_classify": CLASSIFY_SYNCS,
    "change_status": CHANGE_STATUS,
    "commit_gate": COMMIT_GATE,
    "staleness": STALENESS,
    "recent_commits": RECENT_COMMITS,
    "next_versions": NEXT_VERSIONS,
    "release_notes": RELEASE_NOTES,
    "repo_health_report": REPO_HEALTH_REPORT,
    "commit_activity_daily": COMMIT_ACTIVITY_DAILY,
    "ingest_commit_log": INGEST_COMMIT_LOG,
    "latest_repo_state": LATEST_REPO_STATE,
}
