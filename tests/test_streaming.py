"""Streaming page parsing gives the same record rows as parsing the stored pages in one batch."""

import os
import uuid

from pyspark.sql import functions as F

from tatami.operators.extract import bout_rejects, bout_rows, parsed_record_rows
from tatami.streaming.pages import read_parsed_pages, start_page_parsing

BASE = "https://grappling-records.example"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_parses_each_saved_file_once(spark, scratch, data_root):
    run = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:6]}")
    landing, parsed, checkpoint = (os.path.join(run, p) for p in ("landing", "parsed", "checkpoint"))
    pages = spark.read.parquet(f"{data_root}/odd/athlete_pages.parquet")
    first = pages.filter(F.col("url") < F.lit(f"{BASE}/?p=11"))
    rest = pages.filter(F.col("url") >= F.lit(f"{BASE}/?p=11"))
    first.write.parquet(os.path.join(landing, "part-1"))
    start_page_parsing(spark, os.path.join(landing, "*"), parsed, checkpoint, available_now=True).awaitTermination()
    rest.write.parquet(os.path.join(landing, "part-2"))
    start_page_parsing(spark, os.path.join(landing, "*"), parsed, checkpoint, available_now=True).awaitTermination()
    start_page_parsing(spark, os.path.join(landing, "*"), parsed, checkpoint, available_now=True).awaitTermination()

    streamed = read_parsed_pages(spark, parsed)
    batch = parsed_record_rows(pages)
    assert _rows(bout_rows(streamed, BASE)) == _rows(bout_rows(batch, BASE))
    assert _rows(bout_rejects(streamed)) == _rows(bout_rejects(batch))
    assert spark.read.parquet(parsed).count() == parsed_row_count(spark, pages)


def parsed_row_count(spark, pages):
    from tatami.operators.html import RECORD_TABLE_CLASS, parse_pages

    return parse_pages(pages, RECORD_TABLE_CLASS).count()


def test_crawl_from_streamed_rows_matches_batch_crawl(spark, scratch, data_root):
    from tatami.plans import extraction as plan

    run = os.path.join(scratch, f"stream-crawl-{uuid.uuid4().hex[:6]}")
    pages = spark.read.parquet(f"{data_root}/sf0.001/athlete_pages.parquet")
    roster_pages = spark.read.parquet(f"{data_root}/sf0.001/roster_pages.parquet")
    pages.write.parquet(os.path.join(run, "landing", "all"))
    start_page_parsing(
        spark, os.path.join(run, "landing", "*"), os.path.join(run, "parsed"), os.path.join(run, "cp"), available_now=True
    ).awaitTermination()
    streamed = plan.crawl_parsed(roster_pages, read_parsed_pages(spark, os.path.join(run, "parsed")), BASE)
    batch = plan.crawl(roster_pages, pages, BASE)
    a = plan.performance_by_identity(plan.build_tables(streamed).tables)
    b = plan.performance_by_identity(plan.build_tables(batch).tables)
    assert _rows(a) == _rows(b)
