"""Readers and writers on small files built by the tests."""

import datetime as dt
import json
import os
from roadflow.sources import sinks


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_records_and_database_form(spark):
    df = spark.createDataFrame([(1, "A", [(40.0, -74.0)])], "link_id long, borough string, points array<struct<latitude:double,longitude:double>>")
    assert json.loads(sinks.to_records(df).first().record) == {"link_id": 1, "borough": "A", "points": [{"latitude": 40.0, "longitude": -74.0}]}
    assert json.loads(sinks.links_for_database(df).first().points) == [{"latitude": 40.0, "longitude": -74.0}]
