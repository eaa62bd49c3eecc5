"""Raw lines that break a value rule, told apart from good ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBLEM = "struct<column_name:string,problem:string>"


def judged(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Every raw line with ``problems``, an array of (column_name, problem) that is empty for good lines.

    ``rules`` maps "column condition" to the condition. NULL and NaN are
    ``missing``; any other value that breaks its rule is ``out of range``.
    """
    found = []
    for rule, ok in rules.items():
        column = rule.split(" ")[0]
        value = F.col(column).cast("double")
        problem = F.when(value.isNull() | F.isnan(value), "missing").when(~ok, "out of range")
        found.append(F.when(problem.isNotNull(), F.struct(F.lit(column), problem).cast(PROBLEM)))
    return raw.withColumn("problems", F.array_compact(F.array(*found).cast(f"array<{PROBLEM}>")))


def good(lines: DataFrame) -> DataFrame:
    return lines.where(F.size("problems") == 0).drop("problems")


def bad(lines: DataFrame) -> DataFrame:
    """Quarantined lines with all their columns; a line delivered several times whole is kept once."""
    return lines.where(F.size("problems") > 0).distinct()


def findings(quarantined: DataFrame, table: str) -> DataFrame:
    """One row per quarantined line and broken rule."""
    rows = quarantined.select("line_no", F.explode("problems").alias("found"))
    return rows.select(F.lit(table).alias("table_name"), "line_no", "found.*").distinct()
