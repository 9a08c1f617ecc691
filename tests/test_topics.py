import datetime as dt

from larkspur.sources.topics import positions_table, records_from_positions, to_messages


def test_binary_records_decode_and_start_from_positions(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(0, 1, t, None, "a b".encode()), (0, 5, t, b"k1", "é 中".encode()), (1, 2, t, b"k2", b"x"),
            (1, 2, t, b"k2", b"x"), (2, 0, t, None, b"")]
    raw = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, ts TIMESTAMP, msg_key BINARY, msg_value BINARY")
    out = records_from_positions(raw, positions_table(spark, {0: 3}))
    got = sorted((r["kafka_partition"], r["kafka_offset"], r["msg_key"], r["msg_value"]) for r in out.collect())
    assert got == [(0, 5, "k1", "é 中"), (1, 2, "k2", "x"), (2, 0, None, "")]
    assert dict(out.dtypes)["msg_value"] == "string"


def test_messages_keep_null_keys(spark):
    df = spark.createDataFrame([("k", "v w"), (None, "z")], "msg_key STRING, msg_value STRING")
    assert sorted(map(tuple, to_messages(df, "msg_key", ["msg_value"]).collect()), key=repr) == [("k", "v w"), (None, "z")]
