import gzip
import tracemalloc

from quarry.functions.fields import parse_rating
from quarry.sources import corpus
from quarry.sources.sinks import key_value_lines


def test_ratings_before_unusual_line_ends_do_not_parse(spark):
    # Made up for the test: line separators that patterns may take for an end.
    texts = ["4.5", "4.5\u0085", "4.5\u2028", "4.5\u2029", "4\u0085x", "1e999", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r.v for r in df.select(parse_rating("t").alias("v")).collect()]
    assert found[0] == 4.5 and found[1:5] == [None] * 4 and found[6] is None


def test_missing_values_keep_their_place_in_exports(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert key_value_lines(df, ["x", "y", "z"], "|").first().line == "a||c"


def test_millions_of_empty_lines_need_little_memory():
    content = gzip.compress(b"\n" * 1_000_000)
    tracemalloc.start()
    count = sum(1 for _ in corpus._expand_compressed("lines.txt.gz", content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 1_000_000 and peak < 20_000_000
