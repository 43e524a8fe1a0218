"""Which page bodies count as parsed, whatever the types of their fields (all bodies are made up for the test)."""

import datetime as dt

import pytest

from builders import page, pages_rows, reading, station
from pluvio.plans.ingest import page_batch
from pluvio.sources.tables import PAGES

SOUND = page([station("K1", "Alpha")], [reading("2024-06-01T00:00:00+08:00", ("K1", 1.5))])

CASES = {
    "sound": (SOUND, "complete", []),
    "text code": (SOUND.replace('"code": 0', '"code": "zero"'), "complete", []),
    "quoted value": (SOUND.replace("1.5", '"1.5"'), "complete", ["null_value"]),
    "bare NaN": (SOUND.replace("1.5", "NaN"), "complete", ["nan_value"]),
    "text position": (SOUND.replace("103.0", '"east"'), "complete", ["null_location"]),
    "number among stations": (SOUND.replace('"stations": [', '"stations": [3, '), "complete", ["null_id", "null_location", "null_name"]),
    "line feed at the end": (SOUND + "\n", "complete", []),
    "text after the object": (SOUND + " junk", "unparsable", []),
    "bracket after the object": (SOUND + "] junk", "unparsable", []),
    "two objects": (SOUND + "," + SOUND, "unparsable", []),
    "list": ("[" + SOUND + "]", "unparsable", []),
    "cut short": (SOUND[:-4], "unparsable", []),
    "empty object": ("{}", "unparsable", []),
    "empty text": ("", "unparsable", []),
    "no body": (None, "unparsable", []),
    "stations not a list": (SOUND.replace('"stations": [', '"stations": "none", "x": ['), "unparsable", []),
}


@pytest.fixture(scope="module")
def outcome(spark):
    rows = [r for i, (k, c) in enumerate(CASES.items()) for r in pages_rows([c[0]], region=k, start_id=i, request_date=dt.date(2024, 6, 1))]
    batch = page_batch(spark.createDataFrame(rows, PAGES), materialize=False)
    status = {r.region: r.status for r in batch.chains.collect()}
    broken = {}
    for r in batch.violations.collect():
        broken.setdefault(r.region, []).append(r.rule)
    return status, broken


@pytest.mark.parametrize("case", CASES)
def test_page_body(outcome, case):
    status, broken = outcome
    # A single page without a token is a complete chain.
    assert (status[case], sorted(broken.get(case, []))) == CASES[case][1:]
