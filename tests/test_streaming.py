"""Streaming jobs: results equal the batch reports, and restarts neither lose nor repeat records."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F
from larkspur.plans.text import word_counts
from larkspur.streaming import jobs
from larkspur.streaming.redelivery import add_offsets
from larkspur.streaming.sinks import KeyedStore, read_committed
from larkspur.streaming.sources import RECORD_SCHEMA, record_file_stream

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _write_batch(spark, folder, name, rows):
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp-{name}"))
    src = os.path.join(folder, f"tmp-{name}")
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, f"{name}.parquet"))


def _text_rows(start, n, partition=0):
    words = ["alpha", "Beta", "beta", "", "中文", "alpha"]
    return [(partition, start + i, T0 + dt.timedelta(seconds=start + i), None,
             " ".join(words[(start + i + k) % len(words)] for k in range(3)) + (" " if i % 4 == 0 else ""))
            for i in range(n)]


def test_running_word_count_survives_restarts_and_redelivery(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    spec = jobs.RunSpec(os.path.join(scratch, "job"))
    first, second = _text_rows(0, 30), _text_rows(30, 30)
    _write_batch(spark, inbox, "a", first)
    jobs.running_word_count(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    # second file repeats ten records of the first (a redelivery), then new ones
    _write_batch(spark, inbox, "b", first[:10] + second)
    store = jobs.running_word_count(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    got = {r["word"]: r["count"] for r in store.read(spark).collect()}
    all_rows = spark.createDataFrame(first + second, RECORD_SCHEMA)
    expected = {r["word"]: r["count"] for r in word_counts(all_rows).collect()}
    assert got == expected


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    inbox = os.path.join(scratch, "clicks")
    os.makedirs(inbox)
    spec = jobs.RunSpec(os.path.join(scratch, "ingest"))
    rows = _text_rows(0, 40, partition=3)
    _write_batch(spark, inbox, "a", rows[:25])
    jobs.ingest_records(record_file_stream(spark, inbox, "*.parquet"), spec)
    _write_batch(spark, inbox, "b", rows[20:])
    jobs.ingest_records(record_file_stream(spark, inbox, "*.parquet"), spec)
    out = jobs.read_output(spark, spec)
    assert out.count() == 40
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == 40


def test_window_rows_tag_each_record_five_times(spark, scratch):
    inbox = os.path.join(scratch, "lines")
    os.makedirs(inbox)
    rows = _text_rows(0, 12)
    _write_batch(spark, inbox, "a", rows + rows[:3])
    spec = jobs.RunSpec(os.path.join(scratch, "win"))
    jobs.window_rows(record_file_stream(spark, inbox, "*.parquet"), spec)
    out = jobs.read_output(spark, spec)
    per = out.groupBy("kafka_offset").count().collect()
    assert len(per) == 12 and all(r["count"] == 5 for r in per)
    # record i has ts = T0 + i seconds, so it lies in the windows starting i-4 .. i seconds after T0
    secs = F.col("window_start").cast("long") - F.lit(int(T0.replace(tzinfo=dt.timezone.utc).timestamp()))
    bad = out.where((secs > F.col("kafka_offset")) | (secs < F.col("kafka_offset") - 4)
                    | (F.col("window_end").cast("long") - F.col("window_start").cast("long") != 5))
    assert bad.count() == 0


def test_latency_quartiles_discrete(spark, scratch):
    inbox = os.path.join(scratch, "lat")
    os.makedirs(inbox)
    lat = [1, 2, 3, 4]
    rows = [(0, i, T0 + dt.timedelta(seconds=1), None, f"site b {v}") for i, v in enumerate(lat)]
    rows.append((0, 10, T0 + dt.timedelta(seconds=1), None, "other b 5"))
    _write_batch(spark, inbox, "a", rows)
    spec = jobs.RunSpec(os.path.join(scratch, "q"))
    store = jobs.latency_quartiles(record_file_stream(spark, inbox, "*.parquet"), spec)
    got = {(r["site"], r["window_start"]): (r["p25"], r["p50"], r["p75"]) for r in store.read(spark).collect()}
    assert set(v for (s, _), v in got.items() if s == "site") == {(1, 2, 3)}
    assert set(v for (s, _), v in got.items() if s == "other") == {(5, 5, 5)}
    assert len(got) == 6


def test_quartiles_over_batches_with_odd_rows_keep_latencies_once(spark, scratch):
    inbox = os.path.join(scratch, "lat")
    os.makedirs(inbox)
    # made-up clicks: several per group, copies of one record, and messages that are no clicks
    values = ["s b 7", "s b 7", "s b 2147483647", "s b 0", "t b 5", None, "", "s b", "s b x", " b 3", "s b 99999999999"]
    rows = [(0, i, T0 + dt.timedelta(seconds=1), None, v) for i, v in enumerate(values)]
    _write_batch(spark, inbox, "a", rows[:2] + rows[:1])
    _write_batch(spark, inbox, "b", rows[1:] + rows[2:3])
    spec = jobs.RunSpec(os.path.join(scratch, "q"))
    store = jobs.latency_quartiles(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    got = store.read(spark).select("site", "p25", "p50", "p75").collect()
    assert sorted(map(tuple, got)) == [("s", 0, 7, 7)] * 3 + [("t", 5, 5, 5)] * 3
    state = spark.read.format("statestore").option("operatorId", 0).load(spec.checkpoint)
    assert state.count() == 6 and len(state.select("value.*").columns) == 1


def test_windowed_counts_over_several_batches_and_a_restart(spark, scratch):
    inbox = os.path.join(scratch, "words")
    os.makedirs(inbox)
    rows = _text_rows(0, 90)
    # the third file arrives late: its records are older than the second file's
    _write_batch(spark, inbox, "a", rows[:30])
    _write_batch(spark, inbox, "b", rows[60:])
    spec = jobs.RunSpec(os.path.join(scratch, "ww"))
    jobs.windowed_word_count(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    _write_batch(spark, inbox, "c", rows[30:60] + rows[:5])
    store = jobs.windowed_word_count(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    got = {(r["window_start"], r["word"]): r["count"] for r in store.read(spark).collect()}
    want = {}
    for _, _, ts, _, value in rows:
        stripped = value.rstrip(" ")
        words = [""] if value == "" else ([] if stripped == "" else stripped.split(" "))
        sec = int((ts - T0).total_seconds())
        for k in range(3):
            start = T0 + dt.timedelta(seconds=(sec // 10) * 10 - 10 * k)
            for w in words:
                want[(start, w)] = want.get((start, w), 0) + 1
    assert got == want


def test_per_batch_counts_keep_batches_apart(spark, scratch):
    inbox = os.path.join(scratch, "pb")
    os.makedirs(inbox)
    _write_batch(spark, inbox, "a", _text_rows(0, 6))
    _write_batch(spark, inbox, "b", _text_rows(6, 6))
    spec = jobs.RunSpec(os.path.join(scratch, "pbjob"))
    jobs.per_batch_word_count(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    out = jobs.read_batches(spark, spec)
    per_batch = {r["batch_id"]: r["n"] for r in out.groupBy("batch_id").agg(F.sum("count").alias("n")).collect()}
    def n_tokens(value):
        stripped = value.rstrip(" ")
        return 1 if value == "" else (0 if stripped == "" else len(stripped.split(" ")))

    expected = [sum(n_tokens(r[4]) for r in _text_rows(start, 6)) for start in (0, 6)]
    assert sorted(per_batch.values()) == sorted(expected)


def test_keyed_store_snapshot_keeps_contents(spark, scratch):
    from larkspur.streaming.sinks import KeyedStore

    store = KeyedStore(os.path.join(scratch, "store"), ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k STRING, v INT"), 0)
    store.upsert(spark.createDataFrame([("a", 2)], "k STRING, v INT"), 1)
    before = sorted(tuple(r) for r in store.read(spark).collect())
    assert store.compact(spark) == 1
    store.upsert(spark.createDataFrame([("b", 5), ("c", 1)], "k STRING, v INT"), 2)
    store.upsert(spark.createDataFrame([("b", 5), ("c", 1)], "k STRING, v INT"), 2)  # a replayed batch
    store.upsert(spark.createDataFrame([], "k STRING, v INT"), 3)  # an empty batch writes nothing
    assert before == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert not os.path.exists(os.path.join(scratch, "store", "batch=3"))


def test_database_store_survives_a_restart(spark, scratch):
    import uuid

    from larkspur.streaming.sinks import JdbcKeyedStore

    inbox = os.path.join(scratch, "orders_db")
    os.makedirs(inbox)
    # made-up order messages: epoch_ms client_ip user sku amount
    msgs = ["1 1.0.0.5 u1 s1 10.50", "2 1.0.1.9 u2 s2 -3", "3 9.9.9.9 u3 s1 7.25", "4 1.0.0.7 u4 s3 1"]
    rows = [(0, i, T0 + dt.timedelta(minutes=i), None, m) for i, m in enumerate(msgs)]
    rules = spark.createDataFrame([(16777216, 16777471, "East"), (16777472, 16777727, "West")],
                                  "start_num BIGINT, end_num BIGINT, province STRING")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store = JdbcKeyedStore(f"jdbc:derby:memory:r{uuid.uuid4().hex};create=true", "totals", ["province"], props)
    spec = jobs.RunSpec(os.path.join(scratch, "revdb"))
    _write_batch(spark, inbox, "a", rows[:2])
    jobs.running_revenue_by_province(record_file_stream(spark, inbox, "*.parquet"), rules, spec, store=store)
    _write_batch(spark, inbox, "b", rows[1:])
    jobs.running_revenue_by_province(record_file_stream(spark, inbox, "*.parquet"), rules, spec, store=store)
    got = {r["province"]: float(r["revenue"]) for r in store.read(spark).collect()}
    assert got == {"East": 11.5, "West": -3.0, "unknown": 7.25}


def test_an_attempt_that_was_cut_short_does_not_count(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "k STRING, v INT")
    store = KeyedStore(os.path.join(scratch, "store"), ["k"])
    rows.where("k = 'a'").coalesce(1).write.parquet(f"{store.path}/batch=0/attempt=a1")
    os.remove(f"{store.path}/batch=0/attempt=a1/_SUCCESS")
    assert store.read(spark) is None
    store.upsert(rows, 0)
    store.upsert(rows, 0)
    assert sorted(map(tuple, store.read(spark).collect())) == [("a", 1), ("b", 1)]
    assert read_committed(spark, store.path, "batch").count() == 2


def test_offsets_seen_are_kept_as_intervals():
    pick, none = random.Random(1), np.zeros(0, np.int64)
    starts, ends, seen = none, none, set()
    for _ in range(200):
        offsets = [pick.randrange(300) for _ in range(pick.randrange(6))]
        new, starts, ends = add_offsets(starts, ends, np.array(offsets, np.int64))
        fresh = [o not in seen and o not in offsets[:k] for k, o in enumerate(offsets)]
        seen.update(offsets)
        assert new.tolist() == fresh
        assert [o for a, b in zip(starts.tolist(), ends.tolist()) for o in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()
    _, starts, ends = add_offsets(starts, ends, np.arange(300))
    assert (starts.tolist(), ends.tolist()) == ([0], [300])


def test_late_copies_and_small_state(spark, scratch):
    """Two topic partitions in shuffled order over many batches: each record once, few rows of state."""
    pick, inbox = random.Random(2), os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    rows = [(p, o, T0 + dt.timedelta(microseconds=7 * o + 1), None, f"v{o}") for p in (0, 1) for o in range(70_000 * p, 70_000 * p + 300)]
    late = pick.sample(rows, 250)
    pick.shuffle(rows)
    for k in range(3):
        _write_batch(spark, inbox, f"b{k}", rows[k::3] + (late if k else []))
    spec = jobs.RunSpec(os.path.join(scratch, "job"))
    jobs.ingest_records(record_file_stream(spark, inbox, "*.parquet", 1), spec)
    assert sorted(map(tuple, jobs.read_output(spark, spec).collect())) == sorted(rows)
    state = spark.read.format("statestore").load(spec.checkpoint)
    assert state.count() == 2


def test_preview_counts_every_batch(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for k in range(3):
        _write_batch(spark, inbox, f"b{k}", _text_rows(10 * k, 5 + k))
    spec = jobs.RunSpec(os.path.join(scratch, "job"))
    jobs.preview(record_file_stream(spark, inbox, "*.parquet", 1), spec, 2)
    assert sorted(r.input_rows for r in jobs.read_batches(spark, spec).collect()) == [5, 6, 7]
