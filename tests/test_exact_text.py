"""Text with anything after the expected value is refused."""

from pyspark.sql import functions as F

from phonecredit.functions.jsonvalue import with_json


def test_json_must_be_the_whole_text(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},9', "{}]", "", None, "[1,2]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.v for r in with_json(rows, "t", "v").select("i", F.to_json("v").alias("v")).collect()}
    assert got == {0: '{"a":1}', 1: '{"a":1}', 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: "[1,2]"}
