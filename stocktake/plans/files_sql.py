"""DuckDB statements of what the file inventory jobs return, over the
``file_listing`` and ``repo_checks`` tables. The tests compare the jobs with
them."""

_EXCLUDED = r"(^|/)(\.git|node_modules|__pycache__|\.cache)(/|$)"
_FILES = "SELECT DISTINCT path, root, size FROM file_listing WHERE kind = 'file'"

EXCLUDE_PATHS = f"""
SELECT path, root, kind, size, is_executable, mtime FROM file_listing
WHERE NOT regexp_matches(path, '{_EXCLUDED}')
"""

LARGE_FILES = """
SELECT DISTINCT path, root, size FROM file_listing WHERE kind = 'file' AND size > 50000000
"""

EMPTY_FILES = """
SELECT DISTINCT path, root FROM file_listing WHERE kind = 'file' AND size = 0
"""

FIND_REPOS = r"""
SELECT DISTINCT regexp_replace(path, '/\.git$', '') AS repo, root FROM file_listing
WHERE kind = 'dir' AND ends_with(path, '/.git')
  AND NOT regexp_matches(regexp_replace(path, '/\.git$', ''), '(^|/)(node_modules|__pycache__|\.cache|\.git)(/|$)')
"""

USAGE_BY_CHILD = f"""
WITH f AS ({_FILES} AND starts_with(path, root || '/'))
SELECT root, split_part(substr(path, length(root) + 2), '/', 1) AS child, count(*) AS files,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes
FROM f GROUP BY 1, 2
"""

DIRECTORY_SIZES = f"""
WITH f AS ({_FILES} AND starts_with(path, root || '/')),
s AS (SELECT root, coalesce(size, 0) AS size, string_split(substr(path, length(root) + 2), '/') AS segs FROM f),
d AS (SELECT root, size, segs, unnest(range(len(segs))) AS i FROM s)
SELECT root, CASE WHEN i = 0 THEN root ELSE root || '/' || array_to_string(segs[1:i], '/') END AS dir,
       CAST(i AS INTEGER) AS depth, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
FROM d GROUP BY 1, 2, 3
"""

APPROX_SIZE_QUANTILES = f"""
WITH f AS ({_FILES} AND size IS NOT NULL),
g AS (SELECT root, count(*) AS files, list_sort(list(size)) AS s FROM f GROUP BY root)
SELECT root, files, s[(files + 1) // 2] AS p50, s[(9 * files + 9) // 10] AS p90, s[(99 * files + 99) // 100] AS p99 FROM g
"""

LARGEST_FILES_TOPK = f"""
WITH f AS ({_FILES} AND size IS NOT NULL),
r AS (SELECT root, CAST(row_number() OVER (PARTITION BY root ORDER BY size DESC, path) AS INTEGER) AS rank, path, size FROM f)
SELECT root, rank, path, size FROM r WHERE rank <= 10
"""

RENAME_PLAN = r"""
WITH f AS (SELECT DISTINCT path FROM file_listing WHERE kind = 'file'),
e AS (SELECT path, regexp_extract(path, '\.([^./]*)$', 1) AS ext, regexp_replace(path, '/[^/]*$', '') AS dir,
             regexp_extract(path, '[^/]*$', 0) AS name FROM f),
i AS (SELECT *, list_position(['png', 'jpeg', 'jpg', 'webp'], ext) AS r FROM e WHERE ext IN ('png', 'jpeg', 'jpg', 'webp')),
n AS (SELECT *, row_number() OVER (PARTITION BY dir ORDER BY r, name, path) - 1 AS seq FROM i)
SELECT path, dir || '/img_' || CAST(seq AS VARCHAR) || '.' || ext AS new_path, CAST(seq AS INTEGER) AS seq FROM n
"""

PICK_RANDOM = rf"""
WITH f AS (SELECT DISTINCT path, root FROM file_listing WHERE kind = 'file'
           AND regexp_extract(path, '\.([^./]*)$', 1) IN ('png', 'jpg', 'jpeg', 'webp')
           AND NOT regexp_matches(path, '{_EXCLUDED}'))
SELECT root, arg_min(path, md5('wall:' || path)) AS path FROM f GROUP BY root
"""

_EXECUTABLES = """
WITH d AS (SELECT DISTINCT path AS dir FROM file_listing WHERE kind = 'dir' AND ends_with(path, '/bin')),
x AS (SELECT root, regexp_replace(path, '/[^/]*$', '') AS dir, regexp_extract(path, '[^/]*$', 0) AS name
      FROM file_listing WHERE kind IN ('file', 'symlink') AND is_executable),
e AS (SELECT * FROM x WHERE dir IN (SELECT dir FROM d))
"""

DISTINCT_EXECUTABLES = _EXECUTABLES + "SELECT DISTINCT name FROM e"

EXECUTABLE_SHADOWING = _EXECUTABLES + """
, u AS (SELECT DISTINCT root, name, dir FROM e)
SELECT root, name, list_sort(list(dir)) AS dirs FROM u GROUP BY root, name HAVING count(*) >= 2
"""

FILES_BY_REPO = r"""
WITH r AS (SELECT DISTINCT repo FROM repo_checks),
f AS (SELECT DISTINCT path, size FROM file_listing WHERE kind = 'file'),
j AS (SELECT r.repo, f.size, substr(f.path, length(r.repo) + 2) AS rel FROM f JOIN r ON starts_with(f.path, r.repo || '/'))
SELECT repo, count(*) AS files, CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN regexp_matches(rel, '(^|/)\.git(/|$)') THEN coalesce(size, 0) ELSE 0 END) AS BIGINT) AS git_bytes,
       count(*) FILTER (WHERE NOT regexp_matches(rel, '(^|/)\.git(/|$)') AND size > 50000000) AS large
FROM j GROUP BY repo
"""

LOAD_FILE_LISTING = """
WITH d AS (SELECT DISTINCT * FROM file_listing),
c AS (SELECT *, count(*) OVER (PARTITION BY path) AS n FROM d)
SELECT path, root, kind, size, is_executable, mtime,
       CASE WHEN kind IS NULL OR kind NOT IN ('file', 'dir', 'symlink') THEN 'bad kind'
            WHEN NOT coalesce(path = root OR starts_with(path, root || '/'), false) THEN 'outside root'
            WHEN size IS NULL THEN 'missing size'
            WHEN n > 1 THEN 'duplicate path' END AS reason
FROM c
"""

STORAGE_BY_USER = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY inode ORDER BY encode(path)) AS rn, count(*) OVER (PARTITION BY inode) AS n FROM file_inodes)
SELECT user_id, count(*) AS files, CAST(sum(n) AS BIGINT) AS names, CAST(sum(512 * coalesce(blocks, 0)) AS BIGINT) AS disk_bytes,
       count(*) FILTER (links > n) AS linked_outside
FROM f WHERE rn = 1 GROUP BY user_id"""

ORACLES = {
    "storage_by_user": STORAGE_BY_USER,
    "exclude_paths": EXCLUDE_PATHS,
    "large_files": LARGE_FILES,
    "empty_files": EMPTY_FILES,
    "find_repos": FIND_REPOS,
    "usage_by_child": USAGE_BY_CHILD,
    "directory_sizes": DIRECTORY_SIZES,
    "largest_files_topk": LARGEST_FILES_TOPK,
    "rename_plan": RENAME_PLAN,
    "pick_random": PICK_RANDOM,
    "distinct_executables": DISTINCT_EXECUTABLES,
    "executable_shadowing": EXECUTABLE_SHADOWING,
    "files_by_repo": FILES_BY_REPO,
    "load_file_listing": LOAD_FILE_LISTING,
}
