"""Plans that must hold on large tables: little is shuffled, and hot keys are spread."""

import pytest
from pyspark.sql import functions as F

from larkspur.plans import clicks, orders, visits, weather


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [weather.first_weather_lines, orders.largest_orders])
def test_first_rows_are_cut_before_the_shuffle(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_site_browser_pairs_reads_the_clicks_once_without_sorting(spark, data_root):
    plan = plan_of(clicks.site_browser_pairs(spark, f"{data_root}/sf0.001"))
    assert "FileScan" not in plan and "Sort" not in plan


def test_a_busy_host_is_written_by_several_tasks(spark, scratch):
    url = F.concat(F.when(F.col("id") % 2 == 0, "http://busy.site/").otherwise(F.concat(F.lit("http://h"), "id", F.lit(".site/"))), F.sha2(F.col("id").cast("string"), 256))
    spark.range(0, 40_000, numPartitions=8).select(F.col("id").alias("visit_id"), url.alias("url")).write.parquet(f"{scratch}/visit_log.parquet")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        out = visits.cluster_visits_by_host(spark, scratch, 4)
    finally:
        spark.conf.set(size, before)
    busy = out.where("url LIKE 'http://busy.site/%'")
    assert out.count() == 40_000 and busy.select("bucket").distinct().count() == 1
    assert busy.select(F.input_file_name()).distinct().count() > 1
