"""DuckDB statements of what the manifest and snapshot jobs return, over
``manifests``."""


def numeric_order(a: str, b: str) -> tuple[str, str]:
    """SQL lists of (width, digits) for the leading integers of versions ``a``
    and ``b``, padded with zeros to the same length, so that list order is
    numeric order at any width."""

    def parts(v: str) -> str:
        return (
            f"list_transform(string_split(regexp_extract({v}, '^([0-9]+(\\.[0-9]+)*)', 1), '.'), "
            "lambda p: {'w': length(ltrim(p, '0')), 'd': ltrim(p, '0')})"
        )

    n = f"greatest(len({parts(a)}), len({parts(b)}))"

    def pad(v: str) -> str:
        return f"list_concat({parts(v)}, list_transform(range({n} - len({parts(v)})), lambda x: {{'w': 0, 'd': ''}}))"

    return pad(a), pad(b)


def direction(a: str, b: str) -> str:
    pa, pb = numeric_order(a, b)
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
        f"WHEN NOT regexp_matches({a}, '^[0-9]') OR NOT regexp_matches({b}, '^[0-9]') THEN NULL "
        f"WHEN {pa} < {pb} THEN 'up' WHEN {pa} > {pb} THEN 'down' ELSE 'same' END"
    )


def status(cur: str, lat: str) -> str:
    pa, pb = numeric_order(cur, lat)

    def suffix(v: str) -> str:
        return f"regexp_extract({v}, '^([0-9]+(\\.[0-9]+)*)((?s).*)$', 3)"

    return (
        f"CASE WHEN {cur} = 'not found' OR {lat} = 'not found' THEN 'unknown' WHEN {cur} = {lat} THEN 'equal' "
        f"WHEN NOT regexp_matches({cur}, '^[0-9]') OR NOT regexp_matches({lat}, '^[0-9]') THEN 'outdated' "
        f"WHEN {pa} < {pb} THEN 'outdated' WHEN {pa} > {pb} THEN 'equal' "
        f"WHEN {suffix(cur)} = {suffix(lat)} THEN 'equal' ELSE 'outdated' END"
    )


_STRIP_PIN = r"regexp_replace({x}, '^[ \t\r]+|[ \t\r]+$', '', 'g')"
_STRIP_WS = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"

_PARSED = f"""
m AS (SELECT DISTINCT snapshot_id, env_id, taken_at, layout, text FROM manifests WHERE text IS NOT NULL),
l AS (SELECT snapshot_id, env_id, taken_at, layout, unnest(string_split(text, chr(10))) AS line,
             unnest(range(len(string_split(text, chr(10))))) AS pos FROM m),
p AS (SELECT snapshot_id, env_id, taken_at, pos,
        CASE WHEN layout = 'pins' AND contains(line, '==') THEN {_STRIP_PIN.format(x="split_part(line, '==', 1)")}
             WHEN layout = 'listing' AND pos >= 2 AND {_STRIP_WS} <> '' THEN string_split_regex({_STRIP_WS}, '\\s+')[1] END AS package,
        CASE WHEN layout = 'pins' AND contains(line, '==') THEN {_STRIP_PIN.format(x="substr(line, strpos(line, '==') + 2)")}
             WHEN layout = 'listing' AND pos >= 2 AND {_STRIP_WS} <> '' THEN string_split_regex({_STRIP_WS}, '\\s+')[-1] END AS version
      FROM l),
parsed AS (SELECT snapshot_id, env_id, taken_at, package, arg_max(version, pos) AS version FROM p
           WHERE package IS NOT NULL AND package <> '' GROUP BY snapshot_id, env_id, taken_at, package)
"""

PARSE_MANIFESTS = f"WITH {_PARSED} SELECT snapshot_id, env_id, taken_at, package, version FROM parsed"

_SNAPS = "s AS (SELECT DISTINCT snapshot_id, env_id, taken_at FROM manifests WHERE text IS NOT NULL)"


def _diff(pairs: str) -> str:
    return f"""
a AS (SELECT {pairs}.env_id, {pairs}.snapshot_id, {pairs}.prev_snapshot_id, q.package, q.version FROM {pairs} JOIN parsed q ON q.snapshot_id = {pairs}.snapshot_id),
b AS (SELECT {pairs}.env_id, {pairs}.snapshot_id, {pairs}.prev_snapshot_id, q.package, q.version FROM {pairs} JOIN parsed q ON q.snapshot_id = {pairs}.prev_snapshot_id),
j AS (SELECT coalesce(a.env_id, b.env_id) AS env_id, coalesce(a.snapshot_id, b.snapshot_id) AS snapshot_id,
             coalesce(a.prev_snapshot_id, b.prev_snapshot_id) AS prev_snapshot_id, coalesce(a.package, b.package) AS package,
             b.version AS old_version, a.version AS new_version
      FROM a FULL OUTER JOIN b ON a.snapshot_id = b.snapshot_id AND a.package = b.package),
d AS (SELECT *, CASE WHEN old_version IS NULL THEN 'installed' WHEN new_version IS NULL THEN 'removed' ELSE 'upgraded' END AS change,
             {direction('old_version', 'new_version')} AS direction
      FROM j WHERE old_version IS DISTINCT FROM new_version)
"""


_CONSECUTIVE = f"""{_SNAPS},
pr AS (SELECT *, lag(snapshot_id) OVER (PARTITION BY env_id ORDER BY taken_at, snapshot_id) AS prev_snapshot_id FROM s),
pairs AS (SELECT * FROM pr WHERE prev_snapshot_id IS NOT NULL),"""

PIP_SNAPSHOT_DIFF = f"""WITH {_PARSED}, {_CONSECUTIVE} {_diff('pairs')}
SELECT env_id, snapshot_id, prev_snapshot_id, package, old_version, new_version, change, direction FROM d"""

DOWNGRADE_ALERTS = f"""WITH {_PARSED}, {_CONSECUTIVE} {_diff('pairs')}
SELECT d.env_id, d.snapshot_id, pairs.taken_at, d.package, d.old_version, d.new_version
FROM d JOIN pairs ON pairs.snapshot_id = d.snapshot_id WHERE d.direction = 'down'"""

SNAPSHOT_DIFF = f"""WITH {_PARSED}, {_SNAPS},
o AS (SELECT *, row_number() OVER (PARTITION BY env_id ORDER BY taken_at, snapshot_id) AS lo,
             row_number() OVER (PARTITION BY env_id ORDER BY taken_at DESC, snapshot_id DESC) AS hi FROM s),
fl AS (SELECT h.env_id, h.snapshot_id, l.snapshot_id AS prev_snapshot_id FROM o h JOIN o l ON h.env_id = l.env_id
       WHERE h.hi = 1 AND l.lo = 1 AND h.snapshot_id <> l.snapshot_id), {_diff('fl')}
SELECT env_id, package, old_version, new_version, change, direction FROM d"""

_LATEST = f"""{_PARSED},
nw AS (SELECT env_id, snapshot_id FROM (SELECT *, row_number() OVER (PARTITION BY env_id ORDER BY taken_at DESC, snapshot_id DESC) AS rn
       FROM (SELECT DISTINCT env_id, snapshot_id, taken_at FROM manifests WHERE text IS NOT NULL)) WHERE rn = 1),
lt AS (SELECT parsed.env_id, parsed.snapshot_id, parsed.package, parsed.version FROM parsed JOIN nw ON nw.snapshot_id = parsed.snapshot_id)"""

LATEST_ENVIRONMENT_PACKAGES = f"WITH {_LATEST} SELECT * FROM lt"

PACKAGE_VERSION_SPREAD = f"""WITH {_LATEST},
pv AS (SELECT package, version, count(*) AS n FROM lt GROUP BY 1, 2)
SELECT package, CAST(sum(n) AS BIGINT) AS envs, count(*) AS versions, arg_min(version, (-n, version)) AS top_version
FROM pv GROUP BY package"""

PACKAGE_INSTALL_HISTORY = f"""WITH {_PARSED}, {_SNAPS},
t AS (SELECT *, row_number() OVER w AS nth, lead(taken_at) OVER w AS until FROM s WINDOW w AS (PARTITION BY env_id ORDER BY taken_at, snapshot_id)),
listed AS (SELECT t.*, package, version FROM parsed JOIN t USING (snapshot_id)),
marked AS (SELECT *, coalesce(lag(nth) OVER w <> nth - 1 OR lag(version) OVER w <> version, true) AS starts FROM listed WINDOW w AS (PARTITION BY env_id, package ORDER BY nth)),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY env_id, package ORDER BY nth) AS run FROM marked)
SELECT env_id, package, min(version) AS version, arg_min(snapshot_id, nth) AS from_snapshot, min(taken_at) AS valid_from,
       CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to, count(*) AS snapshots
FROM runs GROUP BY env_id, package, run"""

PROFILE_VARIABLES = r"""
WITH d AS (SELECT DISTINCT * FROM profile_dumps WHERE text IS NOT NULL),
l AS (SELECT env_id, dump_id, taken_at, unnest(string_split_regex(text, '\r\n|\n|\r')) AS line, generate_subscripts(string_split_regex(text, '\r\n|\n|\r'), 1) AS pos FROM d),
a AS (SELECT *, row_number() OVER (PARTITION BY env_id, split_part(line, '=', 1) ORDER BY taken_at DESC, dump_id DESC, pos DESC) AS rn FROM l WHERE instr(line, '=') > 1)
SELECT env_id, split_part(line, '=', 1) AS name, substr(line, instr(line, '=') + 1) AS value, dump_id, taken_at AS set_at FROM a WHERE rn = 1"""

ORACLES = {
}
