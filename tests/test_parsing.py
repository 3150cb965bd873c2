from quarry.functions.fields import contains_literal, extract_zip_code, parse_rating
from quarry.sources import caret

# Made up for the test: caret lines covering empty, trailing and surplus fields.
LINES = [(0, "a^^b^c^"), (1, "a^b^"), (2, "^b^c"), (3, "a^b^c^d")]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "line_id long, line string")


def test_strict_dialect_drops_every_empty_piece(spark):
    got = caret.parse_strict(_lines(spark), ["x", "y", "z"]).orderBy("line_id").collect()
    assert [tuple(r) for r in got] == [(0, "a", "b", "c")]


def test_positional_dialect_keeps_inner_empties(spark):
    got = caret.parse_positional(_lines(spark), ["x", "y", "z"]).orderBy("line_id").collect()
    assert [tuple(r) for r in got] == [(0, "a", "", "b"), (2, "", "b", "c"), (3, "a", "b", "c")]


def test_positional_min_fields_fills_missing_with_null(spark):
    got = caret.parse_positional(_lines(spark), ["x", "y", "z"], 2).orderBy("line_id").collect()
    assert [tuple(r) for r in got][1] == (1, "a", "b", None)


def test_quarantine_keeps_every_rejected_line(spark):
    classified = caret.classify_strict(_lines(spark), ["x", "y", "z"])
    rejected = caret.rejected(classified).orderBy("line_id").collect()
    assert [(r.line_id, r.n_fields) for r in rejected] == [(1, 2), (2, 2), (3, 4)]
    assert classified.count() == len(LINES)


def test_rating_parse_is_plain_decimal_only(spark):
    values = ["4", "4.0", " 4 ", "+3.5", ".5", "1e1", "NA", "four", "", "４", "4.0d", "Infinity"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_rating("s")).collect()]
    assert got == [4.0, 4.0, 4.0, 3.5, 0.5, 10.0, None, None, None, None, None, None]


def test_zip_code_is_first_five_digit_run(spark):
    df = spark.createDataFrame([("12345 Main St TX 78701",), ("1 Elm St MA 02139",), ("1 Elm St",)], "a string")
    assert [r[0] for r in df.select(extract_zip_code("a")).collect()] == ["12345", "02139", None]


def test_contains_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("ALBANY, CA",), ("Albany, ca",), ("Matt J.",), ("Big Matt J.",),
                                ("Matt Jo",), ("MattXJ.",)], "s string")
    assert [r.s for r in df.filter(contains_literal("s", "NY")).collect()] == ["ALBANY, CA"]
    assert [r.s for r in df.filter(contains_literal("s", "Matt J.")).collect()] == ["Matt J.", "Big Matt J."]


def test_reviews_reject_bad_ratings_with_reason(spark):
    rows = [(0, "r1^u1^b1^4"), (1, "r2^u2^b1^NA"), (2, "r3^u3^b1"), (3, "r4^^b2^ 5.0 ")]
    classified = caret.classify_reviews(_lines(spark, rows)).orderBy("line_id").collect()
    assert [r.reason for r in classified] == [None, "bad_rating", "too_few_fields", None]
    assert classified[3].user_id == "" and classified[3].stars == 5.0


def test_parsing_survives_repartitioning(spark, sf0001):
    from quarry.tables import read_table
    lines = read_table(spark, sf0001, "review_lines")
    a = caret.parse_reviews(lines).orderBy("line_id").collect()
    b = caret.parse_reviews(lines.repartition(7)).orderBy("line_id").collect()
    assert a == b


def test_caret_files_parse_like_the_line_table(spark, sf0001, scratch):
    import os

    from quarry.tables import read_table

    lines = read_table(spark, sf0001, "biz_lines")
    path = os.path.join(scratch, "business.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(r.line + "\n" for r in lines.orderBy("line_id").collect()))
    names = list(caret.BUSINESS_FIELDS)
    for read, parse in ((lambda: caret.read_delimited_strict(spark, path, names),
                         lambda: caret.parse_strict(lines, names)),
                        (lambda: caret.read_delimited_positional(spark, path, names, 2),
                         lambda: caret.parse_positional(lines, names, 2))):
        got = sorted(tuple(r)[1:] for r in read().collect())
        want = sorted(tuple(r)[1:] for r in parse().collect())
        assert got == want


def test_strict_rating_parse_fails_the_job_on_bad_input(spark):
    import pytest

    good, df = (spark.createDataFrame(rows, "s string") for rows in ([("4.0",)], [("4.0",), ("x",)]))
    assert [r[0] for r in good.select(parse_rating("s", lenient=False)).collect()] == [4.0]
    with pytest.raises(Exception):
        df.select(parse_rating("s", lenient=False)).collect()
