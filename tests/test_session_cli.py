import os
from larkspur.session import checkpoint_root, load_table, path_exists, read_buckets, run_folder, write_buckets


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/larkspur/job/")
    assert not path_exists(spark, a)


def test_load_table(spark, data_root):
    assert load_table(spark, os.path.join(data_root, "sf0.001"), "nations").count() > 0


def test_buckets_keep_every_row_and_leave_no_name(spark, scratch):
    rows = [(None, "a"), (None, "a"), (1, None), (2, "b"), (2, "c")]
    path, schema = f"{scratch}/it's here", "k long, v string"
    before = spark.catalog.listTables()
    for written in (rows, []):
        stored = write_buckets(spark.createDataFrame(written, schema), f"{path}/{len(written)}", schema, "k", 3)
        again = read_buckets(spark, f"{path}/{len(written)}", schema, "k", 3)
        assert sorted(map(str, stored.collect())) == sorted(map(str, again.collect())) == sorted(map(str, spark.createDataFrame(written, schema).collect()))
        assert "Exchange" not in again.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == before
