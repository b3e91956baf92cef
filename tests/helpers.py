"""Builders of small landed feeds for tests."""

import datetime as dt
import json

D1 = dt.date(2025, 1, 6)
D2 = dt.date(2025, 2, 3)


def landed(spark, records, date=D1, landing_id=None, start_pos=0):
    """A landed feed DataFrame from records (dicts become JSON text, str kept as given)."""
    lid = landing_id or int(date.strftime("%Y%m%d")) * 10 + 1
    at = dt.datetime(date.year, date.month, date.day, 3, 15)
    rows = [(date, lid, at, start_pos + i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "ingestion_date date, landing_id long, landed_at timestamp_ntz, pos long, record string")
