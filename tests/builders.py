"""Small hand-made tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pluvio.sources.tables import SCHEMAS

UTC = dt.timezone.utc
SGT = dt.timezone(dt.timedelta(hours=8))


def local(y, m, d, hh=0, mm=0, ss=0, us=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, us, tzinfo=SGT)


def page(stations, readings, token=None, extra=None) -> str:
    data = {"stations": stations, "readings": readings}
    if token is not None:
        data["paginationToken"] = token
    doc = {"code": 0, "data": data, "errorMsg": ""}
    if extra:
        doc.update(extra)
    return json.dumps(doc)


def station(sid, name, lat=1.0, lon=103.0):
    return {"id": sid, "deviceId": "D" + sid, "name": name, "location": {"latitude": lat, "longitude": lon}}


def reading(ts_text, *entries):
    return {"timestamp": ts_text, "data": [{"stationId": s, "value": v} for s, v in entries]}


def write_folder(spark, folder: str, **tables) -> str:
    """Write the given relations (lists of tuples) as ``<name>.parquet``; missing ones empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def pages_rows(unit_pages, region="R1", request_date=dt.date(2024, 6, 1), start_id=0, fetched=None):
    fetched = fetched or dt.datetime(2024, 7, 1, tzinfo=UTC)
    return [
        (start_id + i, region, request_date, i, fetched + dt.timedelta(seconds=i), 200, body)
        for i, body in enumerate(unit_pages)
    ]
