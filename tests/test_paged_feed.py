"""The paged feed against the landed pages it serves; all pages are made up here."""

import datetime as dt
import os

import pytest
from builders import page, pages_rows, reading, station
from compare import spark_rows
from pyspark.sql import functions as F

from pluvio.plans import fetch
from pluvio.operators.validation import page_chains
from pluvio.sources.paged import BrokenChain, follow_tokens, publish_pages
from pluvio.sources.pages import UNIT, effective_pages, parsed_pages
from pluvio.sources.tables import PAGES, TableFolder

DATE = dt.date(2024, 6, 1)


def body(token=None):
    return page([station("K1", "Alpha")], [reading("2024-06-01T00:00:00+08:00", ("K1", 1))], token)


def test_each_page_is_requested_with_the_token_before_it():
    asked = []

    def request(token):
        asked.append(token)
        return {None: body("a"), "a": body("b"), "b": body("")}[token]

    assert follow_tokens(request) == [body("a"), body("b"), body("")] and asked == [None, "a", "b"]


@pytest.mark.parametrize(("pages", "reason"), [
    ({None: body("a")}, "missing"), ({}, "missing"), ({None: body("a"), "a": body("a")}, "repeated_token"),
    ({None: "{}"}, "unparsable"), ({None: body("a"), "a": body()[:-5]}, "unparsable"), ({None: None}, "unparsable"),
    ({None: '{"data": {"stations": {}, "readings": []}}'}, "unparsable"), ({None: "[1]"}, "unparsable"),
])
def test_a_broken_chain_tells_why(pages, reason):
    with pytest.raises(BrokenChain, match=reason):
        follow_tokens(pages.__getitem__)


def test_broken_units_do_not_stop_the_others(spark, tmp_folder):
    units = {
        "sound": [body("a"), body("b"), body()], "beyond the end": [body(), "{}"], "a gap": [body("a"), None, body()],
        "repeats": [body("a"), body("a"), body()], "empty token": [body("")], "R/1 é=%": [body("a"), body()],
    }
    rows = [r for i, (region, bodies) in enumerate(units.items()) for r in pages_rows(bodies, region, DATE, 10 * i) if r[-1]]
    rows += [(99, "only failures", DATE, 0, dt.datetime(2024, 7, 1), 500, None)]
    publish_pages(spark.createDataFrame(rows, PAGES), f"file://{tmp_folder}/feed")
    fetch.fetch_feed(spark, f"file://{tmp_folder}/feed", f"{tmp_folder}/fetched")
    failed = {(r.region, r.reason) for r in fetch.failed_units(spark, f"{tmp_folder}/fetched").collect()}
    assert failed == {("a gap", "missing"), ("repeats", "repeated_token"), ("only failures", "missing")}
    counts = {r.region: r["count"] for r in fetch.fetched_pages(spark, f"{tmp_folder}/fetched").groupBy("region").count().collect()}
    assert counts == {"sound": 3, "beyond the end": 1, "empty token": 1, "R/1 é=%": 2}


def test_a_stream_gives_complete_units_once_across_restarts(spark, data_dir, tmp_folder):
    landed = TableFolder(spark, os.path.join(data_dir, "sf0.001")).pages()
    feed, out = f"file://{tmp_folder}/feed", f"{tmp_folder}/fetched"
    for dates in ("request_date <= '2024-06-10'", "request_date > '2024-06-10'", "false"):
        publish_pages(landed.where(dates), feed)
        fetch.follow_feed(spark, feed, out, f"{tmp_folder}/checkpoint")
    got = fetch.fetched_pages(spark, out)
    complete = page_chains(landed, parsed_pages(landed)).where("status = 'complete'")
    expected = effective_pages(landed).join(complete, UNIT, "left_semi").select(*got.columns)
    assert spark_rows(got.join(complete, UNIT, "left_semi").select(*got.columns)) == spark_rows(expected)
    units = got.select(*UNIT).distinct().count() + fetch.failed_units(spark, out).count()
    assert units == landed.select(*UNIT).distinct().count()
    assert got.groupBy(*UNIT, "page_no").count().where(F.col("count") > 1).isEmpty()
