"""File inventory audits over listings of many scan roots.

Listings may name the same path twice (copies). Every audit that counts or
sums first reduces to distinct rows on the columns it needs, a hash
aggregation keyed by path that spreads evenly; per-root and per-directory
totals then aggregate with map-side combining, so a root holding a large
share of all files never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.paths import ancestors, basename, has_segment, is_under, parent, relative_to
from stocktake.operators.ordered import group_row_number

LARGE_BYTES = 50_000_000
EXCLUDED = (".git", "node_modules", "__pycache__", ".cache")
IMAGE_EXTENSIONS = ("png", "jpeg", "jpg", "webp")


def distinct_files(listing: DataFrame, *cols: str) -> DataFrame:
    """Distinct ``kind = 'file'`` rows projected on path and ``cols``."""
    return listing.filter(F.col("kind") == "file").select("path", *cols).distinct()


def exclude_paths(listing: DataFrame, patterns: Sequence[str] = EXCLUDED) -> DataFrame:
    """Drop rows with any path segment equal to one of ``patterns``."""
    return listing.filter(~has_segment(F.col("path"), patterns))


def large_files(listing: DataFrame, limit_bytes: int = LARGE_BYTES) -> DataFrame:
    """Distinct files strictly larger than ``limit_bytes``."""
    return listing.filter((F.col("kind") == "file") & (F.col("size") > limit_bytes)).select("path", "root", "size").distinct()


def empty_files(listing: DataFrame) -> DataFrame:
    """Distinct zero-byte files."""
    return listing.filter((F.col("kind") == "file") & (F.col("size") == 0)).select("path", "root").distinct()


def find_repos(listing: DataFrame, excludes: Sequence[str] = EXCLUDED) -> DataFrame:
    """Repository roots: parents of ``.git`` directories not inside an
    excluded tree."""
    git = listing.filter((F.col("kind") == "dir") & F.col("path").endswith("/.git"))
    repo = F.regexp_replace("path", "/\\.git$", "")
    return git.select(repo.alias("repo"), "root").filter(~has_segment(F.col("repo"), excludes)).distinct()


def usage_by_child(listing: DataFrame) -> DataFrame:
    """Bytes and file count under each first-level child of every root."""
    files = distinct_files(listing, "root", "size").filter(is_under(F.col("path"), F.col("root")))
    child = F.substring_index(relative_to(F.col("path"), F.col("root")), "/", 1)
    return files.groupBy("root", child.alias("child")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes")
    )


def directory_sizes(listing: DataFrame) -> DataFrame:
    """Bytes and file count under every directory at every depth below each
    root (the root is depth 0), summed over all descendants.

    Files are first totalled per parent directory, so what is expanded to all
    ancestors, and grouped again, is one row per directory instead of per file.
    """
    files = distinct_files(listing, "root", "size").filter(is_under(F.col("path"), F.col("root")))
    totals = files.groupBy("root", parent(F.col("path")).alias("parent")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes")
    )
    segs = F.split(relative_to(F.col("parent"), F.col("root")), "/")
    deepest = F.when(F.col("parent") == F.col("root"), 0).otherwise(F.size(segs))
    dirs = F.transform(
        F.sequence(F.lit(0), deepest),
        lambda i: F.struct(
            i.cast("int").alias("depth"),
            F.when(i == 0, F.col("root")).otherwise(F.concat_ws("/", F.col("root"), F.array_join(F.slice(segs, 1, i), "/"))).alias("dir"),
        ),
    )
    exploded = totals.select("root", "files", "bytes", F.explode(dirs).alias("d"))
    return exploded.groupBy("root", F.col("d.dir").alias("dir"), F.col("d.depth").alias("depth")).agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes")
    )


def size_quantiles(listing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per root: exact file count and approximate p50, p90 and p99 sizes
    (rank error about 1/accuracy of the count)."""
    files = distinct_files(listing, "root", "size").filter(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = files.groupBy("root").agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
    return agg.select("root", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def largest_files(listing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files per root, ties by path. Planned as a group
    limit, so each task keeps only its own top ``k`` per root before the
    shuffle."""
    files = distinct_files(listing, "root", "size").filter(F.col("size").isNotNull())
    w = Window.partitionBy("root").orderBy(F.desc("size"), F.asc("path"))
    ranked = files.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("root", "rank", "path", "size")


def _image_ext(path: Column) -> Column:
    """The image extension of a file name ending in '.png', '.jpeg', '.jpg'
    or '.webp' (lower case only), else null."""
    ext = F.regexp_extract(basename(path), r"\.([^./]*)$", 1)
    return F.when(ext.isin(*IMAGE_EXTENSIONS), ext)


def rename_plan(listing: DataFrame, prefix: str = "img") -> DataFrame:
    """New sequential names for image files per directory: one counter from 0
    across png, jpeg, jpg and webp in that order, then by name. Returns the
    mapping; nothing is moved."""
    files = distinct_files(listing).withColumn("ext", _image_ext(F.col("path"))).filter(F.col("ext").isNotNull())
    rank = F.array_position(F.array(*[F.lit(e) for e in IMAGE_EXTENSIONS]), F.col("ext"))
    files = files.select("path", "ext", parent(F.col("path")).alias("dir"), rank.alias("ext_rank"), basename(F.col("path")).alias("name"))
    numbered = group_row_number(files, ["dir"], [F.col("ext_rank"), F.col("name"), F.col("path")], "n")
    seq = (F.col("n") - 1).cast("int")
    new_path = F.concat(F.col("dir"), F.lit("/"), F.lit(prefix), F.lit("_"), seq.cast("string"), F.lit("."), F.col("ext"))
    return numbered.select("path", new_path.alias("new_path"), seq.alias("seq"))


def pick_random(listing: DataFrame, seed: str = "wall", excludes: Sequence[str] = EXCLUDED) -> DataFrame:
    """One image per root, uniformly and reproducibly: the eligible path with
    the smallest MD5 of ``seed:path``. Combined map-side as a min aggregate."""
    files = distinct_files(listing, "root").filter(_image_ext(F.col("path")).isNotNull())
    files = files.filter(~has_segment(F.col("path"), excludes))
    key = F.md5(F.concat(F.lit(seed + ":"), F.col("path")))
    return files.groupBy("root").agg(F.min(F.struct(key.alias("k"), "path"))["path"].alias("path"))


def _bin_dirs(listing: DataFrame) -> DataFrame:
    return listing.filter((F.col("kind") == "dir") & F.col("path").endswith("/bin")).select(F.col("path").alias("dir")).distinct()


def executables(listing: DataFrame) -> DataFrame:
    """Executable files and symlinks directly inside a ``bin`` or
    ``.local/bin`` directory: (root, dir, name, path)."""
    cand = listing.filter(F.col("kind").isin("file", "symlink") & F.coalesce(F.col("is_executable"), F.lit(False)))
    cand = cand.select("path", "root", parent(F.col("path")).alias("dir"), basename(F.col("path")).alias("name"))
    return cand.join(_bin_dirs(listing), "dir", "left_semi")


def distinct_executables(listing: DataFrame) -> DataFrame:
    return executables(listing).select("name").distinct()


def executable_shadowing(listing: DataFrame) -> DataFrame:
    """Names found directly in two or more bin directories of the same root."""
    ex = executables(listing).select("root", "name", "dir").distinct()
    agg = ex.groupBy("root", "name").agg(F.array_sort(F.collect_list("dir")).alias("dirs"))
    return agg.filter(F.size("dirs") >= 2)


def files_in_repos(files: DataFrame, repos: DataFrame) -> DataFrame:
    """Match files to every repository that contains them.

    ``files`` has path; ``repos`` has repo. Each file is expanded to its
    ancestor directories and equi-joined with the repositories (a prefix
    match without a nested loop). ``rel`` is the path below the repository.
    """
    expanded = files.select("*", F.explode(ancestors(F.col("path"))).alias("repo"))
    j = expanded.join(repos.select("repo").distinct(), "repo")
    return j.withColumn("rel", relative_to(F.col("path"), F.col("repo")))


def files_by_repo(listing: DataFrame, repos: DataFrame, limit_bytes: int = LARGE_BYTES) -> DataFrame:
    """Per repository: files, bytes, bytes inside ``.git`` and large files
    outside it. Files are totalled per directory before they meet the
    repositories; those named ``.git`` themselves apart from the others."""
    name = F.when(basename(F.col("path")) == ".git", "/.git").otherwise("/")
    totals = distinct_files(listing, "size").groupBy(F.concat(parent(F.col("path")), name).alias("path")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
        F.count_if(F.col("size") > limit_bytes).alias("large"),
    )
    in_git = has_segment(F.col("rel"), [".git"])
    return files_in_repos(totals, repos).groupBy("repo").agg(
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum(F.when(in_git, F.col("bytes")).otherwise(F.lit(0))).alias("git_bytes"),
        F.sum(F.when(in_git, F.lit(0)).otherwise(F.col("large"))).alias("large"),
    )


QUARANTINE_REASONS = ("bad kind", "outside root", "missing size", "duplicate path")


def validate_listing(listing: DataFrame) -> DataFrame:
    """Each distinct listing row with ``reason``: the first problem among bad
    kind, outside its root, missing size, and another distinct row with the
    same path; null for clean rows."""
    rows = listing.distinct()
    # Rows per path come from a map-side combined count joined back, not a
    # window, so a path repeated by a large share of the rows is not gathered
    # into one task.
    per_path = rows.groupBy(F.col("path").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(per_path, rows["path"].eqNullSafe(per_path["_p"]), "left")
    dup = F.col("_n") > 1
    reason = (
        F.when(~F.coalesce(F.col("kind").isin("file", "dir", "symlink"), F.lit(False)), F.lit("bad kind"))
        .when(~F.coalesce((F.col("path") == F.col("root")) | is_under(F.col("path"), F.col("root")), F.lit(False)), F.lit("outside root"))
        .when(F.col("size").isNull(), F.lit("missing size"))
        .when(dup, F.lit("duplicate path"))
    )
    return rows.withColumn("reason", reason).drop("_p", "_n")


def cache_cleanup(listing: DataFrame, inodes: DataFrame) -> DataFrame:
    """Per home: the files in its ``.cache`` folder, how many of them the second
    scan does not know, and the disk space that deleting all frees or leaves.
    A stored file is freed only if all its hard links are among them. The name
    with the smallest path decides links and blocks, as in ``storage_by_user``."""
    home = F.col("root").rlike(r"^/home/[^/]+\z") & F.startswith(F.col("path"), F.concat("root", F.lit("/.cache/")))
    cached = listing.filter((F.col("kind") == "file") & home).select("root", "path").distinct()
    first = F.min(F.struct("path", "links", F.coalesce("blocks", F.lit(0)).alias("blocks"))).alias("f")
    stored = inodes.groupBy("inode").agg(first).select("inode", "f.links", (512 * F.col("f.blocks")).alias("bytes"))
    names = cached.join(inodes.select("path", "inode"), "path", "left").groupBy("root", "inode").agg(F.count(F.lit(1)).alias("names"))
    freed = F.col("names") >= F.col("links")
    return names.join(stored, "inode", "left").groupBy("root").agg(
        F.sum("names").alias("files"),
        F.sum(F.when(F.col("inode").isNull(), F.col("names")).otherwise(0)).alias("unknown"),
        F.sum(F.when(freed, F.col("bytes")).otherwise(0)).alias("freed_bytes"),
        F.sum(F.when(~freed, F.col("bytes")).otherwise(0)).alias("kept_bytes"),
    )


def storage_by_user(inodes: DataFrame) -> DataFrame:
    """Disk space per owning user, with a file of several hard links counted
    once. The name with the smallest path decides owner, links and blocks."""
    first = F.min(F.struct("path", "user_id", "links", F.coalesce("blocks", F.lit(0)).alias("blocks"))).alias("f")
    stored = inodes.groupBy("inode").agg(first, F.count(F.lit(1)).alias("names"))
    return stored.groupBy(F.col("f.user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("names").alias("names"),
        F.sum(512 * F.col("f.blocks")).alias("disk_bytes"),
        F.count_if(F.col("f.links") > F.col("names")).alias("linked_outside"),
    )
