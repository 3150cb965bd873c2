import string
import sys

from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii


def test_only_ascii_capitals_change_among_all_characters(spark):
    letter = F.udf(chr, "string", useArrow=True)
    codes = spark.range(0, sys.maxunicode + 1).where("id < 55296 or id > 57343").select(letter("id").alias("c"))
    expected = F.translate("c", string.ascii_uppercase, string.ascii_lowercase)
    assert codes.where(lower_ascii(F.col("c")) != expected).count() == 0
    mixed = F.concat(F.lit("Ab "), "c")
    assert codes.where(lower_ascii(mixed) != F.concat(F.lit("ab "), expected)).count() == 0


def test_missing_text_becomes_empty(spark):
    rows = spark.createDataFrame([(None,), ("ÉA",), ("éA\tB",)], "t string")
    assert [r[0] for r in rows.select(lower_ascii(F.col("t"))).collect()] == ["", "Éa", "éa\tb"]
