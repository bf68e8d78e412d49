"""Intermediate tables."""

from pyspark.sql import functions as F

from relaydesk.llm.tables import stored


def test_stored_tables_are_compressed_well_and_read_back(spark):
    table = stored(spark.range(5).coalesce(1))
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
    assert sorted(r["id"] for r in table.collect()) == [0, 1, 2, 3, 4]


def test_storing_a_table_leaves_no_shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = manager.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert not shuffle_files() - before
    assert table.count() == 10
