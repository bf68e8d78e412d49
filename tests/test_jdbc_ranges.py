import pytest
from pyspark.sql import functions as F

from relaydesk.sources.jdbc import key_range_predicates
from relaydesk.sources.tables import RESULT, read_table

from conftest import data_dir


@pytest.mark.parametrize("depth", [1, 2])
def test_key_ranges_cover_each_key_once(spark, depth):
    ids = read_table(spark, data_dir("odd"), RESULT).select("id")
    # Made-up keys of other shapes: upper case, braces, empty, non-ASCII, NULL.
    extra = spark.createDataFrame(
        [("0F8FAD5B-D9CB",), ("{0f8f}",), ("",), ("zz",), ("ñ",), ("f",), ("ffff",), (None,)], "id string"
    )
    keys = ids.unionByName(extra)
    preds = key_range_predicates("id", depth)
    hits = keys.select(sum(F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in preds).alias("n"))
    assert {r.n for r in hits.distinct().collect()} == {1}
    assert len(preds) == (17 if depth == 1 else 257)
