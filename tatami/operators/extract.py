"""Extraction of roster rows and bout rows from parsed pages, with a rejects side output.

A malformed row never stops a crawl: every table row of a record table is either a valid
bout row or a reject with a reason, checked in a fixed order. All checks are Column
expressions over the parsed cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions import (
    absolute_url,
    full_name,
    normalize_opponent,
    padded_digits_to,
)
from tatami.operators.html import (
    RECORD_TABLE_CLASS,
    distinct_page_rows,
    html_table_rows,
    parse_pages,
)

# Cell positions of a bout row on an athlete page.
MATCH_ID, OPPONENT, RESULT, METHOD, COMPETITION, WEIGHT, STAGE, YEAR = range(8)
BOUT_CELLS = 8

# Reasons a record table or one of its rows is rejected, in the order they are checked.
REJECT_REASONS = ("no_tbody", "short_row", "no_span", "bad_match_id", "bad_year")


def _cell(i: int):
    return F.get(F.col("cells"), i)


def extract_roster(roster_pages: DataFrame, base_url: str) -> DataFrame:
    """``page_url, row_pos, name, nickname, url`` for every listed athlete row.

    Every ``<tr>`` with ``<td>`` cells counts for ``row_pos``; rows with fewer than three cells
    or without a link in the first cell are skipped. The name joins the first two cells
    (see :func:`tatami.functions.full_name`), the nickname is the third cell's text and the
    url is the base plus the first cell's link. An athlete listed twice gives two rows.
    """
    rows = html_table_rows(roster_pages, table_class=None)
    return rows.filter(
        (F.size("cells") >= 3) & _cell(0).getField("href").isNotNull()
    ).select(
        F.col("url").alias("page_url"),
        "row_pos",
        full_name(_cell(0).getField("text"), _cell(1).getField("text")).alias("name"),
        F.coalesce(_cell(2).getField("text"), F.lit("")).alias("nickname"),
        absolute_url(base_url, _cell(0).getField("href")).alias("url"),
    )


def parsed_record_rows(athlete_pages: DataFrame, table_class: str = RECORD_TABLE_CLASS) -> DataFrame:
    """Record-table rows of each distinct athlete page, with ``reason`` (null when valid)."""
    return classify_record_rows(parse_pages(athlete_pages, table_class))


def classify_record_rows(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_pages` (copies allowed) as ``page_url, row_pos, cells, reason``.

    Copies of a page are dropped, then each row gets the first reason it fails, or null.
    """
    parsed = distinct_page_rows(parsed)
    reason = (
        F.when(F.col("row_pos").isNull(), F.lit("no_tbody"))
        .when(F.size("cells") < BOUT_CELLS, F.lit("short_row"))
        .when(_cell(OPPONENT).getField("span_text").isNull(), F.lit("no_span"))
        .when(
            padded_digits_to(_cell(MATCH_ID).getField("text"), "long").isNull(),
            F.lit("bad_match_id"),
        )
        .when(
            padded_digits_to(_cell(YEAR).getField("text"), "int").isNull(),
            F.lit("bad_year"),
        )
    )
    return parsed.select(F.col("url").alias("page_url"), "row_pos", "cells", reason.alias("reason"))


def bout_rows(record_rows: DataFrame, base_url: str) -> DataFrame:
    """The valid rows of :func:`parsed_record_rows` as typed bout rows.

    Columns ``page_url, row_pos, match_id, opponent_name, opponent_url, result, method,
    competition, weight, stage, year``. Texts are untrimmed; match id and year are the
    trimmed digits as integers. The opponent's name is the span text (unknown-opponent
    spellings become ``Unknown``) and the link is taken from the opponent cell only.
    """
    def text(i):
        return _cell(i).getField("text")

    return record_rows.filter(F.col("reason").isNull()).select(
        "page_url",
        "row_pos",
        padded_digits_to(text(MATCH_ID), "long").alias("match_id"),
        normalize_opponent(_cell(OPPONENT).getField("span_text")).alias("opponent_name"),
        absolute_url(base_url, _cell(OPPONENT).getField("href")).alias("opponent_url"),
        text(RESULT).alias("result"),
        text(METHOD).alias("method"),
        text(COMPETITION).alias("competition"),
        text(WEIGHT).alias("weight"),
        text(STAGE).alias("stage"),
        padded_digits_to(text(YEAR), "int").alias("year"),
    )


def extract_bouts(
    athlete_pages: DataFrame, base_url: str, table_class: str = RECORD_TABLE_CLASS
) -> DataFrame:
    """Every valid bout row of every distinct saved athlete page."""
    return bout_rows(parsed_record_rows(athlete_pages, table_class), base_url)


def bout_rejects(record_rows: DataFrame) -> DataFrame:
    """``page_url, row_pos, reason`` for tables without ``<tbody>`` and malformed rows."""
    return record_rows.filter(F.col("reason").isNotNull()).select("page_url", "row_pos", "reason")


def read_pages(roster_pages: DataFrame, athlete_pages: DataFrame) -> DataFrame:
    """Every stored page once: ``url, kind, html, fetched_at`` with kind roster or athlete.

    Copies of a page are identical, so one row per url is kept as it was stored.
    """
    cols = ["url", "html", "fetched_at"]
    both = roster_pages.select(F.lit("roster").alias("kind"), *cols).unionByName(
        athlete_pages.select(F.lit("athlete").alias("kind"), *cols)
    )
    return both.dropDuplicates(["url"]).select("url", "kind", "html", "fetched_at")


__all__ = [
    "REJECT_REASONS",
    "bout_rejects",
    "bout_rows",
    "classify_record_rows",
    "extract_bouts",
    "extract_roster",
    "parsed_record_rows",
    "read_pages",
]
