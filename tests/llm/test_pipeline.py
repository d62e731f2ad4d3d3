import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, data_root):
    tables = str(data_root / "sf0.01")
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "pipeline_test")
        assert docs.schema == documents.schema
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] == counts[4]
    assert docs.join(documents, "doc_id").filter(docs["text"] != documents["text"]).count() > 0
    bad = docs.join(labels, "doc_id").filter("quality = 0").count()
    assert bad < 0.1 * labels.filter("quality = 0").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_odd_tables_pass_through(spark):
    rows = [(None, None), (1, ""), (2, "a b c"), (2, "a b c"), (3, "one two three four five six " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    docs = docs.withColumn("kept", F.lit("clash"))
    for df in (docs, docs.limit(0)):
        out = corpus_pipeline.drop_near_duplicates(spark, df, "")
        assert out.columns == df.columns
        out = corpus_pipeline.cut_repeated_passages(spark, df, "")
        assert out.columns == df.columns and out.count() == df.count()
        assert corpus_pipeline.apply_quality_rules(spark, df, "").count() == 0
