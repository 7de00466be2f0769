"""Parsing edge cases, file-table round trips, JDBC, and sinks driven through fake clients.

Lines, messages and clients here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from tidepool.session import new_work_dir
from tidepool.sources import files, sinks
from tidepool.sources.text import parse_access_log, parse_sensor_lines


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")


def test_sensor_lines(spark):
    texts = ["sensor_1,10,13", "sensor_1,11,13.5,", "", "id,ts,vc", " sensor_2 , 5 , 1.0 ", "s;1;2",
             "s,1x,2", "s,1,n/a", "s,1", "s,1,2,extra", ",1,2", "s,-4,-0.5"]
    good, bad = parse_sensor_lines(lines(spark, texts))
    assert sorted(tuple(r) for r in good.collect()) == [
        (0, "sensor_1", 10, 13.0), (1, "sensor_1", 11, 13.5), (11, "s", -4, -0.5)]
    assert good.count() + bad.count() == len(texts)
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_line_ends_are_no_part_of_a_number(spark):
    texts = ["s,1,2.5\r", "s,1\r,2.5", "s,1,2.5 ", "s,1,2.5\u0085", "s,1,2.5\n", "s,1,2.5"]
    good, bad = parse_sensor_lines(lines(spark, texts))
    assert [r.line_no for r in good.collect()] == [5]
    assert sorted(r.line for r in bad.collect()) == sorted(texts[:5])


def test_text_survives_a_file_table(spark):
    path = new_work_dir(spark, "csv_text_test")
    ddl = "id STRING, timestamp BIGINT, vc DOUBLE"
    kept = [(" a ", 1, 1.0), ("a,b", 2, None), ('say "hi"', 3, 3.5), ("", 4, 0.0), (None, 5, 1.0), ("back\\slash", 6, 2.0)]
    rows = spark.createDataFrame(kept, ddl)
    for _ in range(2):
        rows.write.options(**files.CSV_OPTIONS).mode("append").csv(path)
    back = [tuple(r) for r in files.read_csv_table(spark, path, ddl).collect()]
    assert sorted(back, key=repr) == sorted(kept * 2, key=repr)


def test_access_lines(spark):
    ok = "10.0.0.1 u7 - 03/05/2026:23:45:03 +0000 GET /a?b=%20c"
    texts = [ok, "10.0.0.1  u7 - 03/05/2026:23:45:03 +0000 GET /a", "10.0.0.1 - - 31/02/2026:00:00:00 +0000 GET /",
             "10.0.0.1 - - 03/05/2026:25:00:00 +0000 GET /", "-- log rotated --", "", "10.0.0.2 - - 3/05/2026:23:45:03 +0000 GET /"]
    access, bad = parse_access_log(lines(spark, texts))
    got = [tuple(r) for r in access.collect()]
    assert got == [(0, "10.0.0.1", "u7", 1777851903, "GET", "/a?b=%20c")]
    assert bad.count() == len(texts) - 1


def test_csv_file_table_round_trip(spark):
    path = new_work_dir(spark, "csv_test")
    ddl = "id STRING, timestamp BIGINT, vc DOUBLE"
    spark.createDataFrame([], ddl).write.options(**files.CSV_OPTIONS).csv(path)
    name = f"t_{uuid.uuid4().hex[:8]}"
    files.register_csv_table(spark, name, path, ddl)
    src = spark.createDataFrame([("sensor_1", 1, 10.0), ("sensor_2", 2, None)], "id string, ts bigint, vc double")
    src.createOrReplaceTempView(f"{name}_src")
    files.insert_into_csv_table(spark, name, f"SELECT id, ts, vc FROM {name}_src")
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "sensor_1,1,10.0" in text
    back = sorted(tuple(r) for r in files.read_csv_table(spark, path, ddl).collect())
    assert back == [("sensor_1", 1, 10.0), ("sensor_2", 2, None)]


class FakeProducer:
    sent: list = []

    def send(self, topic, value):
        FakeProducer.sent.append((topic, value))

    def flush(self):
        pass

    def close(self):
        pass


class FakeHash:
    store: dict = {}

    def hset(self, name, field, value):
        FakeHash.store.setdefault(name, {})[field] = value

    def close(self):
        pass


class FakeIndex:
    docs: dict = {}

    def bulk(self, actions):
        for a in actions:
            FakeIndex.docs[a["_id"]] = a["_source"]

    def close(self):
        pass


def test_sinks_with_fake_clients(spark):
    # Local mode runs tasks in worker processes, so the fakes record in the driver only when collected;
    # the payloads themselves are checked directly and delivery is exercised for errors.
    df = lines(spark, ["hello 1", "hello 2", "x", "a b c", ""])
    payload = sinks.queue_payload(df)
    assert [r["value"] for r in payload.orderBy("line_no").collect()] == ["hello 1", "hello 2", "x", "a b c", ""]
    sinks.publish(payload, FakeProducer, "topic")
    pairs = sinks.hash_payload(df)
    assert sorted(tuple(r) for r in pairs.collect()) == [("a", "b"), ("hello", "2")]
    sinks.hash_upsert(pairs, FakeHash, "h")
    readings = spark.createDataFrame([("sensor_1", 5, 10.0, 1), ("sensor_1", 5, 10.0, 1), ("s", 6, None, 2)],
                                     "id string, ts bigint, vc double, seq bigint")
    docs = sinks.document_payload(readings)
    assert sorted(tuple(r) for r in docs.collect()) == [("1", "WaterSensor(sensor_1,5,10.0)"),
                                                          ("2", "WaterSensor(s,6,null)")]
    sinks.index_documents(docs, FakeIndex, "sensors")
