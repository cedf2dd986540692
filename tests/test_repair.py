"""Repair of rescued readings, on made-up rows with known outcomes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.columns import BRONZE_COLS
from sensorlake.operators import repair

#: Rescue data, what is already filled, and then: values after the repair, repaired columns, defects.
CASES = [
    (None, {"ID": 7}, {"ID": 7}, [], []),
    ('{"SPEED":"12,5","AN3":"bad"}', {}, {"SPEED": 12.5, "AN3": None}, ["SPEED"], ["AN3"]),
    ('{"id":9.0,"X":7,"an4":" +1.25 "}', {}, {"ID": 9, "AN4": 1.25}, ["ID", "AN4"], []),
    ('{"id":"8","Id":8}', {}, {"ID": None}, [], ["Id", "id"]),
    ('{"ID":6.5,"SPEED":"1,2,3","TORQUE":"NaN","AN5":null}', {}, {"ID": None, "SPEED": None}, [], ["ID", "SPEED", "TORQUE"]),
    ('{"ID":"12,0","timestamp":"2020-05-01T10:00:00.5"}', {}, {"ID": 12, "TIMESTAMP": dt.datetime(2020, 5, 1, 10, 0, 0, 500000)}, ["ID", "TIMESTAMP"], []),
    ('{"ID":5}', {"ID": 7}, {"ID": 7}, [], ["ID"]),
    ('{"_corrupt":"{broken","ID":5}', {}, {"ID": None}, [], ["_corrupt"]),
    ('{"ID":5,"ID":5}', {}, {"ID": None}, [], ["_corrupt"]),
    ("[1]", {}, {"ID": None}, [], ["_corrupt"]),
]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = spark.createDataFrame([(i, text, given.get("ID")) for i, (text, given, *_) in enumerate(CASES)], "reading_id long, _rescued_data string, ID long")
    empty = {c: F.lit(None).cast("timestamp_ntz" if c == "TIMESTAMP" else "double") for c in BRONZE_COLS if c not in rows.columns}
    return {r["reading_id"]: r for r in repair.repair(rows.withColumns(empty).select(*BRONZE_COLS)).withColumn("ready", repair.ready_for_silver()).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rescued_values_return_to_their_columns(repaired, i):
    text, _, values, filled, defects = CASES[i]
    row = repaired[i]
    assert {c: row[c] for c in values} == values
    assert (row["repaired"], row["defects"], row["_rescued_data"]) == (filled, defects, text)
    assert row["ready"] == (row["ID"] is not None and not defects)
