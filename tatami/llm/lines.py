"""Removal of lines that a site repeats on many of its pages.

Pages are grouped by host. A line is boilerplate of a host when the share of its pages that
contain the line exceeds a ratio, so a menu of a small site goes while a sentence that many
unrelated sites quote stays.

Templates often belong to one section of a site, and pages written one by one hardly ever share a
line, so the ratio is one page in a hundred. On small sites, where that is less than a page or a
few, a minimum number of pages keeps lines that are alike by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatami.llm.common import saved


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int, host: str, text: str) -> DataFrame:
    """``site, boilerplate``: per host the hashes of its repeated lines, for hosts that have any.

    A page counts once for each line it holds, so the count is combined before it is shuffled
    and a large host is no large group. A host has fewer such lines than the mean number of
    lines on its pages divided by ``ratio``.
    """
    lines = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _line_hash))
    held = pages.select(F.col(host).alias("site"), F.explode(lines).alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("holding")
    )
    sizes = pages.groupBy(F.col(host).alias("whole_site")).agg(F.count("*").alias("pages"))
    common = held.where(F.col("holding") >= least_pages).join(sizes, F.col("site").eqNullSafe(F.col("whole_site")))
    return (
        common.where(F.col("holding") > ratio * F.col("pages")).groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, ratio: float = 0.01, least_pages: int = 5, host: str = "source", text: str = "text"
) -> DataFrame:
    """``pages`` with boilerplate lines cut from the text, and their number in ``lines_dropped``.

    Lines are compared without surrounding spaces; blank lines are kept. A line goes when more
    than ``ratio`` of its host's pages, and at least ``least_pages``, hold it. Every row stays:
    a page of nothing but boilerplate has an empty text, a null text stays null, and pages with
    a null host form one host. Repeated rows count as pages. ``n_chars``, if there is such a
    column, follows the text. A column that is already called lines_dropped is replaced.
    """
    found = saved(boilerplate_lines(pages, ratio, least_pages, host, text), "boilerplate")
    found = found.withColumnsRenamed({"site": "__site", "boilerplate": "__boilerplate"})
    joined = pages.join(found, F.col(host).eqNullSafe(F.col("__site")), "left")
    kept = F.filter(_lines(text), lambda x: ~F.array_contains("__boilerplate", _line_hash(x)))
    cut = joined.withColumn("__kept", F.when(F.col("__boilerplate").isNotNull(), kept))
    dropped = F.coalesce(F.size(_lines(text)) - F.size("__kept"), F.lit(0))
    cut = cut.withColumn("lines_dropped", F.when(F.col("__kept").isNull(), 0).otherwise(dropped))
    cut = cut.withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("__kept", "\n")).otherwise(F.col(text)))
    if "n_chars" in pages.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(pages.schema["n_chars"].dataType))
    return cut.drop("__site", "__boilerplate", "__kept")
