"""Page files, JDBC loads into an in-process database, and old and new match layouts read together."""

import os
import uuid

from pyspark.sql import functions as F
from tatami.operators.extract import extract_bouts
from tatami.sources.pages import read_saved_files


def test_pages_saved_as_files(spark, scratch):
    folder = os.path.join(scratch, f"saved-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    # Made-up pages for the test.
    pages = {
        "a.html": '<table class="table table-striped sort_table"><tbody><tr><td>1</td><td><span>X</span></td>'
        "<td>W</td><td>RNC</td><td>Open</td><td>ABS</td><td>F</td><td>2020</td></tr></tbody></table>",
        "b.html": "<html>\n<p>no table</p>\n</html>",
    }
    for name, html in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(html)
    listed = spark.read.text(os.path.join(folder, "*.html")).select(F.input_file_name().alias("file")).distinct()
    file_urls = listed.select("file", F.concat(F.lit("https://records.test/"), F.regexp_extract("file", r"([ab])\.html$", 1)).alias("url"))
    got = read_saved_files(spark, os.path.join(folder, "*.html"), file_urls)
    by_url = {r["url"]: r["html"] for r in got.collect()}
    assert by_url == {"https://records.test/a": pages["a.html"], "https://records.test/b": pages["b.html"]}
    bouts = extract_bouts(got, "https://records.test").collect()
    assert [(b["page_url"], b["match_id"], b["opponent_name"]) for b in bouts] == [("https://records.test/a", 1, "X")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
