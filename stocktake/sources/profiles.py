"""Environment variables printed after loading a shell profile: one text of
``NAME=value`` lines per dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_assignments(dumps: DataFrame) -> DataFrame:
    """(env_id, dump_id, taken_at, pos, name, value) for every line with a name
    before its first ``=``. Names and values stay as written."""
    lines = dumps.select("env_id", "dump_id", "taken_at", F.posexplode(F.split("text", r"\r\n|\n|\r")).alias("pos", "line"))
    at = F.instr("line", "=")
    return lines.filter(at > 1).select(
        "env_id", "dump_id", "taken_at", "pos", F.substring_index("line", "=", 1).alias("name"), F.expr("substring(line, instr(line, '=') + 1)").alias("value")
    )


def current_variables(dumps: DataFrame) -> DataFrame:
    """The last value given to each variable of each environment, by time, then
    dump, then line. A variable that later dumps no longer list keeps its value."""
    last = F.max(F.struct("taken_at", "dump_id", "pos", "value")).alias("v")
    return profile_assignments(dumps).groupBy("env_id", "name").agg(last).select("env_id", "name", "v.value", "v.dump_id", F.col("v.taken_at").alias("set_at"))
