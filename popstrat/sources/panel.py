"""Panel files: headerless text listing sample, population, super-population
and sequencing platforms, one sample per line.

Lines arrive as rows of a ``panel_lines`` table (file_name, line_no, line).
Parsing is a Spark job: fields are split on tabs when the line has one,
otherwise on runs of spaces, then trimmed; empty fields are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from popstrat.functions.genotype import strip_ws
from popstrat.sources.text import numbered_lines


def line_fields(line="line") -> Column:
    """Trimmed, non-empty fields of one panel line."""
    raw = F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r+$", "")
    parts = F.when(F.instr(raw, "\t") > 0, F.split(raw, "\t")).otherwise(F.split(raw, " +"))
    return F.filter(F.transform(parts, lambda x: strip_ws(x)), lambda x: x != "")


def parse_panel_lines(panel_lines: DataFrame) -> DataFrame:
    """One parsed row per panel line with at least two fields.

    Columns: file_name, line_no, sample_id, population, super_population,
    platforms (trailing commas removed, in order).
    """
    f = line_fields()
    parsed = panel_lines.select("file_name", "line_no", f.alias("fields"))
    return parsed.where(F.size("fields") >= 2).select(
        "file_name",
        "line_no",
        F.get(F.col("fields"), 0).alias("sample_id"),
        F.get(F.col("fields"), 1).alias("population"),
        F.get(F.col("fields"), 2).alias("super_population"),
        F.transform(F.slice("fields", 4, 1 << 30), lambda p: F.regexp_replace(p, ",$", "")).alias(
            "platforms"
        ),
    )


def read_panel(panel_lines: DataFrame, file_name: str = "cohort_all.panel") -> DataFrame:
    """One row per sample of a panel file.

    Identical rows collapse.  A sample listed with two different populations
    makes any action on the result fail with an error that names the sample
    (raised inside the query, so nothing is collected to check it).
    """
    rows = parse_panel_lines(panel_lines.where(F.col("file_name") == file_name))
    per_sample = rows.groupBy("sample_id").agg(
        F.count_distinct("population").alias("n_populations"),
        F.min(F.struct("population", "super_population", "platforms")).alias("row"),
    )
    # A condition is never pruned, so even a bare count() fails.
    single = F.when(
        F.col("n_populations") > 1,
        F.raise_error(
            F.concat(
                F.lit(f"panel {file_name}: sample "),
                F.col("sample_id"),
                F.lit(" is listed with two different populations"),
            )
        ),
    ).otherwise(F.lit("yes"))
    return per_sample.where(single == "yes").select("sample_id", "row.*")


def read_panel_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per sample of a panel text file, by the rules of ``read_panel``."""
    return read_panel(numbered_lines(spark, path).withColumn("file_name", F.lit(path)), path)


def filter_panel(panel: DataFrame, populations: Iterable[str] | None = None, condition: Column | None = None) -> DataFrame:
    """Panel rows whose population is in ``populations`` (exact, case-sensitive).

    ``condition`` may add any predicate over sample_id and population.  An
    empty population set keeps nothing.
    """
    out = panel
    if populations is not None:
        pops = list(populations)
        out = out.where(F.col("population").isin(pops) if pops else F.lit(False))
    if condition is not None:
        out = out.where(condition)
    return out


def panel_quarantine(panel_lines: DataFrame) -> DataFrame:
    """Panel lines a loader sets aside, with the reason (first match wins).

    Reasons: ``blank`` (no fields), ``too_few_fields`` (one field),
    ``conflict`` (the sample appears in the same file with another
    population; every such line), ``repeat`` (parses identically to an
    earlier line of the same file).
    """
    fields = panel_lines.select("file_name", "line_no", line_fields().alias("fields"))
    parsed = fields.select(
        "file_name",
        "line_no",
        "fields",
        F.get(F.col("fields"), 0).alias("sample_id"),
        F.get(F.col("fields"), 1).alias("population"),
        F.struct(
            F.get(F.col("fields"), 0),
            F.get(F.col("fields"), 1),
            F.get(F.col("fields"), 2),
            F.transform(F.slice("fields", 4, 1 << 30), lambda p: F.regexp_replace(p, ",$", "")),
        ).alias("row"),
    )
    full = parsed.where(F.size("fields") >= 2)
    conflicts = (
        full.groupBy("file_name", "sample_id")
        .agg(F.count_distinct("population").alias("n_pop"))
        .where(F.col("n_pop") > 1)
        .select("file_name", "sample_id", F.lit(True).alias("is_conflict"))
    )
    first_seen = Window.partitionBy("file_name", "row").orderBy("line_no")
    ranked = full.join(conflicts, ["file_name", "sample_id"], "left").withColumn(
        "occurrence", F.row_number().over(first_seen)
    )
    long_reasons = ranked.select(
        "file_name",
        "line_no",
        F.when(F.col("is_conflict"), F.lit("conflict"))
        .when(F.col("occurrence") > 1, F.lit("repeat"))
        .alias("reason"),
    )
    short_reasons = parsed.where(F.size("fields") < 2).select(
        "file_name",
        "line_no",
        F.when(F.size("fields") == 0, F.lit("blank")).otherwise(F.lit("too_few_fields")).alias("reason"),
    )
    return long_reasons.unionByName(short_reasons).where(F.col("reason").isNotNull())
