"""Reading archives by byte ranges. The pages are made up for the tests."""

from pyspark.sql import functions as F

from martsmith.llm import warc


def test_ranges_are_read_by_different_tasks(spark, scratch):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
                                    F.sha2(F.col("id").cast("string"), 512).alias("html"))
    archives = warc.write_archives(warc.with_originals(pages, "page_id", "html").coalesce(1), "page_id", "url", "html", scratch)
    got = warc.read_archives(archives, 4096).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r.record_id) for r in got) == list(range(300))
    assert len({r.task for r in got}) > 4
    assert warc.read_archives(archives.limit(0)).count() == 0
