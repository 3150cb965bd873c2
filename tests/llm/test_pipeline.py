import corpus_pipeline
from quarry.session import stored
from quarry.tables import read_table


def test_stages_drop_what_they_should_and_keep_the_rest(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert counts[1] >= 0.99 * counts[0] and counts[2] < counts[1]
    texts = [r.text for r in docs.select("text").collect()]
    assert len(set(texts)) == len(texts)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf0001).collect()} == ids


def test_stages_on_an_empty_table_and_odd_rows(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    # Made up: missing values in every column, and repeated rows.
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0)], docs.schema)
    for rows in (docs.limit(0), odd, docs.limit(50).union(odd)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, sf0001).collect()
