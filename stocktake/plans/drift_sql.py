"""DuckDB statements of what the lock and cache jobs return, over
``env_configs``, ``version_cache`` and ``pkg_catalog``. Jobs that need the
TOML watchlists have no SQL statement (DuckDB has no TOML reader); the tests
check them against a plain-Python version instead."""

from stocktake.plans.snapshots_sql import status

_LOCK = "'$.locks.nodes.nixpkgs.locked"
_BRANCH = (
    "CASE WHEN url IS NULL OR url = '' THEN 'nixos-unstable' "
    "WHEN contains(url, 'github:') AND contains(url, '/') THEN regexp_extract(string_split(url, '/')[-1], '^[^?#]*', 0) "
    "ELSE 'unknown' END"
)


def _fields(src: str) -> str:
    return f"""
j AS (SELECT *, CASE WHEN json_valid(lock_doc) THEN lock_doc END AS doc FROM {src}),
f AS (SELECT *, json_extract_string(doc, {_LOCK}.rev') AS locked_rev,
             TRY_CAST(json_extract(doc, {_LOCK}.lastModified') AS BIGINT) AS last_modified,
             json_extract_string(doc, {_LOCK}.url') AS url FROM j),
locks AS (SELECT *, {_BRANCH} AS branch FROM f)"""


_LATEST = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY env_id ORDER BY captured_at DESC, lock_doc DESC NULLS LAST,
           watch_doc DESC NULLS LAST, platform DESC NULLS LAST) AS rn FROM env_configs) WHERE rn = 1)"""

EXTRACT_LOCKS = f"WITH {_LATEST}, {_fields('latest')} SELECT env_id, platform, branch, locked_rev, last_modified FROM locks"

BRANCH_ADOPTION = f"""WITH {_LATEST}, {_fields('latest')},
a AS (SELECT *, CASE WHEN last_modified IS NOT NULL AND last_modified <> 0
                     THEN CAST(floor((1706745600 - last_modified) / 86400) AS BIGINT) END AS age FROM locks)
SELECT branch, platform, count(*) AS envs, count(*) FILTER (WHERE locked_rev IS NULL) AS no_lock,
       list_sort(list(age) FILTER (WHERE age IS NOT NULL))[(count(age) - 1) // 2 + 1] AS median_age_days
FROM a GROUP BY branch, platform"""

LOCK_UPDATE_HISTORY = f"""WITH c AS (SELECT DISTINCT env_id, captured_at, platform, lock_doc, watch_doc FROM env_configs), {_fields('c')},
w AS (SELECT *, lag(locked_rev) OVER win AS old_rev, lag(last_modified) OVER win AS old_lm, row_number() OVER win AS n
      FROM locks WINDOW win AS (PARTITION BY env_id ORDER BY captured_at))
SELECT env_id, captured_at, old_rev, locked_rev AS new_rev, branch AS new_branch,
       CASE WHEN old_lm IS NULL OR old_lm = 0 OR last_modified IS NULL OR last_modified = 0 THEN NULL
            ELSE CAST(floor((last_modified - old_lm) / 86400) AS BIGINT) END AS days_gained
FROM w WHERE n > 1 AND old_rev IS DISTINCT FROM locked_rev"""

LOOKUP_CACHE_HEALTH = """
WITH j AS (SELECT c.*, p.version AS catalog_version FROM version_cache c
           LEFT JOIN pkg_catalog p ON p.ref = c.ref AND p.platform = c.platform AND p.package = c.package)
SELECT CASE WHEN regexp_full_match(ref, '[0-9a-f]{40}') THEN 'revision' ELSE 'branch' END AS ref_kind, platform,
       count(*) AS keys, count(*) FILTER (WHERE 1706745600 - fetched_at < 3600) AS fresh,
       count(*) FILTER (WHERE catalog_version IS NOT NULL AND catalog_version <> version) AS differs,
       count(*) FILTER (WHERE catalog_version IS NULL) AS orphans
FROM j GROUP BY 1, 2"""

CATALOG_REVISION_DIFF = f"""
WITH a AS (SELECT platform, package, version AS old_version FROM pkg_catalog WHERE ref = 'stable-23.11'),
b AS (SELECT platform, package, version AS new_version FROM pkg_catalog WHERE ref = 'unstable'),
j AS (SELECT coalesce(a.platform, b.platform) AS platform, coalesce(a.package, b.package) AS package, old_version, new_version
      FROM a FULL OUTER JOIN b ON a.platform = b.platform AND a.package = b.package)
SELECT platform, package, old_version, new_version,
       CASE WHEN old_version IS NULL THEN 'installed' WHEN new_version IS NULL THEN 'removed' ELSE 'upgraded' END AS change,
       CASE WHEN old_version IS NOT NULL AND new_version IS NOT NULL THEN {status('old_version', 'new_version')} END AS status
FROM j WHERE old_version IS DISTINCT FROM new_version"""

STALE_ENVIRONMENTS = f"""WITH {_LATEST}, {_fields('latest')},
a AS (SELECT *, CAST(floor((CAST(1706745600 AS BIGINT) * 1000000 - epoch_us(captured_at)) / 86400000000) AS BIGINT) AS age_days FROM locks)
SELECT env_id, captured_at, age_days, platform, branch, locked_rev FROM a WHERE age_days >= 30"""

UPSERT_ENV_STATE = f"WITH {_LATEST} SELECT env_id, captured_at, platform, lock_doc, watch_doc FROM latest"

ORACLES = {
    "extract_locks": EXTRACT_LOCKS,
    "branch_adoption": BRANCH_ADOPTION,
    "lock_update_history": LOCK_UPDATE_HISTORY,
    "lookup_cache_health": LOOKUP_CACHE_HEALTH,
    "catalog_revision_diff": CATALOG_REVISION_DIFF,
    "upsert_env_state": UPSERT_ENV_STATE,
    "stale_environments": STALE_ENVIRONMENTS,
}
