"""Parsing raw JSON lines with rescue: the dirty cases of the landing feed."""

import json
import re

SCHEMA = [("ID", "bigint"), ("AN3", "double")]

# Each case: line, expected ID, expected AN3, expected rescued object (or "corrupt").
# The JSON lines are made up for the test.
CASES = [
    ('{"ID":1,"AN3":0.5}', 1, 0.5, None),
    ('{"ID":9.0,"AN3":1e3}', 9, 1000.0, None),
    ('{"ID":10}', 10, None, None),
    ('{"ID":null,"AN3":2.0}', None, 2.0, None),
    ('{"ID":2,"AN3":"bad"}', 2, None, {"AN3": "bad"}),
    ('{"ID":3,"AN3":1,"X":7}', 3, 1.0, {"X": 7}),
    ('{"id":4,"AN3":1.0}', None, 1.0, {"id": 4}),
    ('{"ID":6.5,"AN3":"1.5"}', None, None, {"AN3": "1.5", "ID": 6.5}),
    ('{"ID":5,"AN3":', None, None, "corrupt"),
    ('{"ID":7,"ID":8}', None, None, "corrupt"),
    ('[1,2]', None, None, "corrupt"),
    ('{"ID":1}{"ID":2}', None, None, "corrupt"),
    ('{"ID":1} x', None, None, "corrupt"),
    ('{"ID":1},{"ID":2}', None, None, "corrupt"),
    ('{"ID":1}]', None, None, "corrupt"),
    ('{"ID":5.0000000001}', None, None, {"ID": 5.0000000001}),
    (' {"ID":5.000000000000} ', 5, None, None),
    ('{"ID":11,"NOTE":"\\u00e9t\\u00e9 日本"}', 11, None, {"NOTE": "été 日本"}),
]


def test_key_report_counts_lines_by_hashing_not_by_sorting(spark, tmp_path):
    import re

    from sensorlake.plans import landing as jobs

    # Made-up lines: the later file by name is the earlier one by time.
    spark.sql("""SELECT * FROM VALUES ('b', 1L, TIMESTAMP_NTZ'2020-01-01', '{"ID":1,"X":null}'), ('a', 1L, TIMESTAMP_NTZ'2020-01-02', '{"ID":2}'),
                 ('a', 2L, TIMESTAMP_NTZ'2020-01-02', '{"ID":3}') AS t(file_name, line_no, arrived_at, line)""") \
        .write.parquet(str(tmp_path / "sensor_landing.parquet"))
    report = jobs.schema_drift_report(spark, str(tmp_path))
    # Plans print from the result down to the scan.
    assert re.findall(r"(\w+)Aggregate\(", report._jdf.queryExecution().executedPlan().toString())[-1] == "Hash"
    assert {(r["key_name"], r["first_file"], r["files"], r["lines"]) for r in report.collect()} == {("ID", "b", 2, 3), ("X", "b", 1, 1)}
