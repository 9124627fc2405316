"""Repository audits from check results, file listings and commit logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.paths import has_segment
from stocktake.functions.sketches import approx_distinct
from stocktake.functions.text import nonempty_line_count
from stocktake.functions.timecalc import whole_hours_since
from stocktake.operators.files import LARGE_BYTES, files_in_repos, large_files
from stocktake.operators.ordered import group_next_value

AS_OF = 1706745600  # 2024-02-01T00:00:00Z
UP_TO_DATE = "Already up to date"
OUTCOME_RANK = {"error": 3, "updated": 2, "up to date": 1}  # precedence at equal check times


def repositories(checks: DataFrame) -> DataFrame:
    return checks.select("repo").distinct()


def pull_outcome(exit_code: Column, output: Column) -> Column:
    """``error`` on a non-zero or missing exit code, else ``up to date`` when the
    output says so (exact wording), else ``updated``."""
    return (
        F.when(exit_code.isNull() | (exit_code != 0), F.lit("error"))
        .when(F.coalesce(output.contains(UP_TO_DATE), F.lit(False)), F.lit("up to date"))
        .otherwise(F.lit("updated"))
    )


def classify_syncs(checks: DataFrame) -> DataFrame:
    pulls = checks.filter(F.col("command") == "pull")
    return pulls.select("repo", "checked_at", pull_outcome(F.col("exit_code"), F.col("output")).alias("outcome"))


def latest_status(checks: DataFrame) -> DataFrame:
    """Per repository: time and pending-change count of its newest successful
    ``status`` check; at equal times the check listing more changes wins."""
    ok = checks.filter((F.col("command") == "status") & (F.col("exit_code") == 0))
    best = F.max(F.struct("checked_at", nonempty_line_count(F.col("output")).alias("changes"))).alias("s")
    return ok.groupBy("repo").agg(best).select("repo", F.col("s.checked_at").alias("status_at"), F.col("s.changes").alias("changes"))


def latest_pull(checks: DataFrame) -> DataFrame:
    """Per repository: time and outcome of its newest ``pull`` check; at equal
    times error beats updated beats up to date."""
    outcome = pull_outcome(F.col("exit_code"), F.col("output"))
    rank = F.create_map(*[x for k, v in OUTCOME_RANK.items() for x in (F.lit(k), F.lit(v))])[outcome]
    pulls = checks.filter(F.col("command") == "pull")
    best = F.max(F.struct("checked_at", rank.alias("r"), outcome.alias("outcome"))).alias("p")
    return pulls.groupBy("repo").agg(best).select("repo", F.col("p.checked_at").alias("pull_at"), F.col("p.outcome").alias("pull_outcome"))


def change_status(checks: DataFrame) -> DataFrame:
    """Per repository: pending changes and ``clean`` or ``N changes``; plus a
    total row (repo null) that is ``dirty`` when any repository has changes."""
    per_repo = repositories(checks).join(latest_status(checks), "repo", "left").select(
        "repo", F.coalesce("changes", F.lit(0)).cast("long").alias("changes")
    )
    rolled = per_repo.rollup("repo").agg(
        F.sum("changes").cast("long").alias("changes"), F.grouping("repo").alias("_total")
    )
    label = (
        F.when(F.col("_total") == 1, F.when(F.col("changes") > 0, F.lit("dirty")).otherwise(F.lit("clean")))
        .when(F.col("changes") == 0, F.lit("clean"))
        .otherwise(F.concat(F.col("changes").cast("string"), F.lit(" changes")))
    )
    return rolled.select("repo", "changes", label.alias("label"))


def commit_gate(checks: DataFrame, listing: DataFrame, limit_bytes: int | None = LARGE_BYTES) -> DataFrame:
    """Per repository: ``not found`` (no directory in the listing), ``skipped
    (large files)`` (a file over the limit outside ``.git``), ``no changes`` or
    ``ready``. ``limit_bytes=None`` disables the size gate."""
    repos = repositories(checks)
    present = (
        listing.filter(F.col("kind") == "dir")
        .select(F.col("path").alias("repo"))
        .join(repos, "repo", "left_semi")
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    out = repos.join(present, "repo", "left").join(latest_status(checks), "repo", "left")
    if limit_bytes is None:
        out = out.withColumn("large_files", F.lit(0).cast("long"))
    else:
        big = files_in_repos(large_files(listing, limit_bytes), repos)
        big = big.filter(~has_segment(F.col("rel"), [".git"])).groupBy("repo").agg(F.count(F.lit(1)).alias("large_files"))
        out = out.join(big, "repo", "left")
    out = out.select(
        "repo",
        F.coalesce("_present", F.lit(False)).alias("_present"),
        F.coalesce("large_files", F.lit(0)).cast("long").alias("large_files"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
    )
    status = (
        F.when(~F.col("_present"), F.lit("not found"))
        .when(F.col("large_files") > 0, F.lit("skipped (large files)"))
        .when(F.col("changes") == 0, F.lit("no changes"))
        .otherwise(F.lit("ready"))
    )
    return out.select("repo", status.alias("status"), "large_files", "changes")


def distinct_commits(log: DataFrame, *cols: str) -> DataFrame:
    """Each (repo, commit_id) once; repeated rows are copies."""
    return log.select("repo", "commit_id", *cols).distinct()


def staleness(log: DataFrame, as_of: int = AS_OF) -> DataFrame:
    last = log.groupBy("repo").agg(F.max("authored_at").alias("last_commit"))
    return last.select("repo", "last_commit", whole_hours_since(F.col("last_commit"), as_of).alias("hours"))


def recent_commits(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest commits per repository, ties by commit id; planned as a
    group limit so each task keeps only its own top ``k`` per repository."""
    c = distinct_commits(log, "authored_at", "subject")
    w = Window.partitionBy("repo").orderBy(F.desc("authored_at"), F.asc("commit_id"))
    ranked = c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("repo", "rank", "commit_id", "authored_at", "subject")


def tags(log: DataFrame) -> DataFrame:
    """(repo, tag, tagged_at) from ``tag: <name>`` decorations; a tag's time is
    its commit's author time."""
    refs = distinct_commits(log, "authored_at", "refs").select("repo", "authored_at", F.explode("refs").alias("ref"))
    named = refs.filter(F.col("ref").startswith("tag: "))
    return named.select("repo", F.expr("substring(ref, 6)").alias("tag"), F.col("authored_at").alias("tagged_at")).distinct()


_TAG = r"^v?([0-9]+)\.([0-9]+)\.([0-9]+)"
DEFAULT_NEXT = {"major": "v1.0.0", "minor": "v0.1.0", "patch": "v0.0.1"}


def _next_number(digits: Column) -> Column:
    """The number after a whole number written in digits: the last digit that
    is not 9 rises by one, and the nines behind it become zeros."""
    kept, nines = F.regexp_extract(digits, "^([0-9]*?)(9*)$", 1), F.regexp_extract(digits, "^([0-9]*?)(9*)$", 2)
    last = F.coalesce(F.right(kept, F.lit(1)).try_cast("int"), F.lit(0))
    return F.concat(F.substring(kept, F.lit(1), F.greatest(F.length(kept) - 1, F.lit(0))), (last + 1).cast("string"), F.repeat(F.lit("0"), F.length(nines)))


def bump(tag: Column, release_type: str) -> Column:
    """Next version after ``tag``: the chosen part plus one, lower parts zero,
    always with a leading ``v``. A tag that does not start with three
    integers gives the first version of that type (``v0.1.0`` for an unknown
    type)."""
    # Parts may have any number of digits, so they stay text.
    major, minor, patch = (F.regexp_replace(F.regexp_extract(tag, _TAG, i), "^0+(?=[0-9])", "") for i in (1, 2, 3))

    if release_type == "major":
        nxt = F.concat(F.lit("v"), _next_number(major), F.lit(".0.0"))
    elif release_type == "patch":
        nxt = F.concat(F.lit("v"), major, F.lit("."), minor, F.lit("."), _next_number(patch))
    else:
        nxt = F.concat(F.lit("v"), major, F.lit("."), _next_number(minor), F.lit(".0"))
    default = DEFAULT_NEXT.get(release_type, "v0.1.0")
    if release_type not in DEFAULT_NEXT:
        nxt = F.lit(default)
    return F.when(F.coalesce(tag.rlike(_TAG), F.lit(False)), nxt).otherwise(F.lit(default))


def next_versions(log: DataFrame, release_type: str = "minor") -> DataFrame:
    """Each repository's newest tag (ties by name, descending) and the next
    version for ``release_type``."""
    latest = tags(log).groupBy("repo").agg(F.max(F.struct("tagged_at", "tag"))["tag"].alias("latest_tag"))
    repos = log.select("repo").distinct()
    j = repos.join(latest, "repo", "left")
    return j.select("repo", "latest_tag", bump(F.col("latest_tag"), release_type).alias("next_version"))


def change_type(subject: Column) -> Column:
    """Conventional-commit type (``feat`` of ``feat(ui): ...``), else ``other``."""
    t = F.regexp_extract(subject, r"^([a-z]+)(\([^)]*\))?!?:", 1)
    return F.when(t != "", t).otherwise(F.lit("other"))


def with_release(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``release`` to ``commits`` (repo, authored_at, ...) of the log: the
    earliest tag at or after the commit's time (ties by tag name), else
    ``unreleased``.

    Commits and tags are merged into one time line per repository and each
    commit takes the next tag on it: a forward as-of join, balanced over
    slices of large repositories.
    """
    tg = tags(log).select("repo", F.col("tagged_at").alias("authored_at"), F.lit(1).alias("kind"), "tag")
    both = commits.withColumn("kind", F.lit(0)).unionByName(tg, allowMissingColumns=True)
    line = group_next_value(both, ["repo"], ["authored_at", "kind", "tag"], "tag", "release")
    return line.filter(F.col("kind") == 0).withColumn("release", F.coalesce("release", F.lit("unreleased"))).drop("kind", "tag")


def release_notes(log: DataFrame) -> DataFrame:
    """Commits per (repository, release, change type)."""
    commits = distinct_commits(log, "authored_at", "subject").select("repo", "authored_at", change_type(F.col("subject")).alias("change_type"))
    assigned = with_release(log, commits)
    return assigned.groupBy("repo", "release", "change_type").agg(F.count(F.lit(1)).alias("commits"))


def commit_activity_daily(log: DataFrame) -> DataFrame:
    """Commits and distinct authors per repository per UTC day."""
    c = distinct_commits(log, "authored_at", "author")
    per_author = c.groupBy("repo", F.to_date("authored_at").alias("day"), "author").agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("repo", "day").agg(F.sum("n").alias("commits"), F.count("author").alias("authors"))


def approx_distinct_authors(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per repository: exact distinct commits and an HLL sketch estimate of
    distinct authors (see ``functions.sketches.approx_distinct``)."""
    c = distinct_commits(log, "author")
    return c.groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"), approx_distinct(F.col("author"), lg_k).alias("approx_authors")
    )


def merge_commits(rows: DataFrame) -> DataFrame:
    """One row per (repo, commit_id); refs is the sorted union of all rows'
    refs. Combined map-side, so repeated extracts never gather in one task."""
    exploded = rows.select(
        "repo", "commit_id", F.struct("authored_at", "author", "subject").alias("v"), F.explode_outer("refs").alias("ref")
    )
    agg = exploded.groupBy("repo", "commit_id").agg(F.max("v").alias("v"), F.array_sort(F.collect_set("ref")).alias("refs"))
    return agg.select("repo", "commit_id", "v.authored_at", "v.author", "refs", "v.subject")


def repo_health(checks: DataFrame, log: DataFrame, listing: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """One row per repository: gate status, pending changes, hours since the
    last commit and the latest pull outcome."""
    gate = commit_gate(checks, listing).select("repo", F.col("status").alias("gate_status"), "changes")
    hours = staleness(log, as_of).select("repo", "hours")
    pull = latest_pull(checks).select("repo", F.col("pull_outcome").alias("last_pull"))
    return gate.join(hours, "repo", "left").join(pull, "repo", "left").select("repo", "gate_status", "changes", "hours", "last_pull")


# Headings of a changelog in their order, and the commit types under each;
# types named nowhere belong to the heading without types.
CHANGELOG_GROUPS = [
    ("🚀 Features", ["feat"]),
    ("🐛 Bug Fixes", ["fix"]),
    ("💼 Other", []),
    ("🚜 Refactor", ["refactor"]),
    ("📚 Documentation", ["docs"]),
    ("🎨 Styling", ["style"]),
    ("⚙️ Miscellaneous Tasks", ["chore", "ci"]),
]


def changelog_entry(subject: Column) -> Column:
    """``- _(scope)_ Text`` for a commit subject, without its type; null when no
    text remains."""
    prefix = r"^[a-z]+(?:\(([^)]*)\))?!?:"
    scope = F.regexp_extract(subject, prefix, 1)
    text = F.regexp_replace(F.regexp_replace(subject, prefix, ""), r"^\s+|\s+\z", "")
    first = F.substring(text, 1, 1)
    text = F.concat(F.when(first.between("a", "z"), F.upper(first)).otherwise(first), F.substring(text, F.lit(2), F.length(text)))
    mark = F.when(scope != "", F.concat(F.lit("_("), scope, F.lit(")_ "))).otherwise(F.lit(""))
    return F.when(text != "", F.regexp_replace(F.concat(F.lit("- "), mark, text), r"\r\n|\n|\r", " "))


def changelog_sections(log: DataFrame) -> DataFrame:
    """(repo, release, released_at, section): the Markdown section of every
    release with commits, its entries grouped by kind of change and oldest
    first. A section is one value and holds all entries of its release."""
    kind = change_type(F.col("subject"))
    group = F.lit(next(i for i, (_, types) in enumerate(CHANGELOG_GROUPS) if not types))
    for i, (_, types) in enumerate(CHANGELOG_GROUPS):
        group = F.when(kind.isin(types), F.lit(i)).otherwise(group) if types else group
    commits = distinct_commits(log, "authored_at", "subject").select(
        "repo", "authored_at", "commit_id", group.alias("group"), changelog_entry(F.col("subject")).alias("entry")
    )
    item = F.when(F.col("entry").isNotNull(), F.struct("group", "authored_at", "commit_id", "entry"))
    releases = with_release(log, commits).groupBy("repo", "release").agg(F.array_sort(F.collect_list(item)).alias("items"))
    times = tags(log).groupBy("repo", F.col("tag").alias("release")).agg(F.max("tagged_at").alias("released_at"))
    dated = releases.join(times, ["repo", "release"], "left")

    def part(i: int, heading: str) -> Column:
        own = F.transform(F.filter("items", lambda x: x["group"] == i), lambda x: x["entry"])
        return F.when(F.size(own) > 0, F.concat(F.lit(f"\n### {heading}\n"), F.array_join(own, "\n")))

    day = F.concat(F.lit(" - "), F.date_format("released_at", "yyyy-MM-dd"))
    title = F.concat(F.lit("## ["), F.regexp_replace("release", "^v", ""), F.lit("]"), F.coalesce(day, F.lit("")))
    section = F.concat_ws("\n", title, *[part(i, heading) for i, (heading, _) in enumerate(CHANGELOG_GROUPS)])
    return dated.select("repo", "release", "released_at", section.alias("section"))


def failing_syncs(checks: DataFrame) -> DataFrame:
    """Repositories whose newest pull failed: the failures since the last pull
    that worked, their first and last time, and that pull's time. At equal
    times a failure counts as the later one."""
    pulls = checks.filter(F.col("command") == "pull")
    failed = pull_outcome(F.col("exit_code"), F.col("output")) == "error"
    worked = pulls.filter(~failed).groupBy("repo").agg(F.max("checked_at").alias("last_success"))
    since = pulls.filter(failed).distinct().select("repo", "checked_at").join(worked, "repo", "left")
    since = since.filter(F.col("last_success").isNull() | (F.col("checked_at") >= F.col("last_success")))
    return since.groupBy("repo").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("checked_at").alias("failing_since"),
        F.max("checked_at").alias("last_failure"),
        F.max("last_success").alias("last_success"),
    )
