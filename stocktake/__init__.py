"""stocktake: inventory and drift analytics on Spark.

The library turns raw captures from many environments, repositories and users
(lock metadata, watchlists, package manifests, file listings, repository
checks, commit logs, bookmark stores, fetched JSON, clipboard events and log
records) into report tables. Every job is a DataFrame plan; Python runs only
inside tasks where a document format needs a parser Spark does not ship.

Layout:

- ``functions``: Column expressions (version ordering, paths, text, time).
- ``sources``: typed table readers and document parsers.
- ``operators``: DataFrame-to-DataFrame operators, grouped by subject.
- ``plans``: whole jobs over a folder of tables, with their outputs.
- ``streaming``: Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
