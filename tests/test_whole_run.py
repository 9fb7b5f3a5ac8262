"""The whole run: what it keeps, what it estimates, and when a resumed run may reuse a step."""

import tempfile
from datetime import datetime, timezone

import pytest

from chromaflow.operators.profile import exports_by_month


def test_months_are_those_of_utc(spark):
    sheet = spark.createDataFrame([(1, datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc))], "feature_id BIGINT, exported_at TIMESTAMP")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(exports_by_month(sheet).first()["month"]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
