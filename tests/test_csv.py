"""Reading of large CSV files."""

from pyspark.sql import functions as F

from strata.sources.csv import csv_scan, csv_sink

SCHEMA = "id long, name string"


def test_a_file_without_values_over_several_lines_is_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    csv_sink(spark.range(50_000).select("id", F.concat(F.lit('a "quoted", '), "id").alias("name")).coalesce(1), path)
    width = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    try:
        whole, split = (csv_scan(spark, path, SCHEMA, multi_line) for multi_line in (True, False))
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert tasks[0] == 1 < tasks[1]
        assert split.count() == 50_000
        assert split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", width)
