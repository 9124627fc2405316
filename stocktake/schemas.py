"""Declared schemas of the input tables.

Tables are always read with these schemas, never inferred, so a drifting file
fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()

ENV_CONFIGS = _schema(("env_id", L), ("captured_at", T), ("platform", S), ("lock_doc", S), ("watch_doc", S))
PKG_CATALOG = _schema(("ref", S), ("platform", S), ("package", S), ("version", S))
VERSION_CACHE = _schema(("ref", S), ("platform", S), ("package", S), ("version", S), ("fetched_at", L))
MANIFESTS = _schema(("snapshot_id", L), ("env_id", L), ("taken_at", T), ("layout", S), ("text", S))
FILE_LISTING = _schema(
    ("path", S), ("root", S), ("kind", S), ("size", L), ("is_executable", B), ("mtime", T)
)
REPO_CHECKS = _schema(("repo", S), ("checked_at", T), ("command", S), ("exit_code", I), ("output", S))
COMMIT_LOG = _schema(
    ("repo", S), ("commit_id", S), ("authored_at", T), ("author", S), ("refs", ArrayType(S)), ("subject", S)
)
LINK_PLACES = _schema(
    ("owner", S), ("id", L), ("url", S), ("title", S), ("visit_count", L), ("last_visit_date", L)
)
LINK_ENTRIES = _schema(
    ("owner", S), ("id", L), ("type", I), ("fk", L), ("parent", L), ("position", I), ("title", S),
    ("date_added", L), ("last_modified", L),
)
JSON_DOCS = _schema(
    ("doc_id", L), ("owner", S), ("kind", S), ("request", S), ("fetched_at", T), ("body", S)
)
CLIP_EVENTS = _schema(("owner", S), ("seq", L), ("ts", T), ("action", S), ("content", S))
LOG_MESSAGES = _schema(("ts", T), ("host", S), ("level", S), ("message", S))
FILE_INODES = _schema(("path", S), ("inode", L), ("user_id", L), ("links", I), ("blocks", L))
PROFILE_DUMPS = _schema(("dump_id", L), ("env_id", L), ("taken_at", T), ("text", S))
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

TABLES: dict[str, StructType] = {
    "env_configs": ENV_CONFIGS,
    "pkg_catalog": PKG_CATALOG,
    "version_cache": VERSION_CACHE,
    "manifests": MANIFESTS,
    "file_listing": FILE_LISTING,
    "repo_checks": REPO_CHECKS,
    "commit_log": COMMIT_LOG,
    "link_places": LINK_PLACES,
    "link_entries": LINK_ENTRIES,
    "json_docs": JSON_DOCS,
    "clip_events": CLIP_EVENTS,
    "log_messages": LOG_MESSAGES,
    "file_inodes": FILE_INODES,
    "profile_dumps": PROFILE_DUMPS,
    "documents": DOCUMENTS,
}
