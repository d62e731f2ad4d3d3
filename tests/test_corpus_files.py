from pathlib import Path

from glyphgram.sources import corpus


def test_numbers_run_through_whole_files(spark, scratch_dir):
    # Made-up lines with every kind of line end.
    texts = {"a/x 1+1.txt": "一\r\n二\r三\n\n四", "b/y.txt": "中文\n" * 5000, "empty.txt": ""}
    for name, text in texts.items():
        path = Path(scratch_dir, "tree", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("gbk"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        imported = corpus.import_corpus_files(spark, f"{scratch_dir}/tree")
        rows = sorted(tuple(r) for r in imported.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("/a/x 1+1.txt", i, t) for i, t in enumerate(["一", "二", "三", "", "四"])]
    assert rows == expected + [("/b/y.txt", i, "中文") for i in range(5000)]


def test_differing_files_are_reported(spark):
    columns = "file_path string, line_no long, line_id long, text string"
    delivered = [("/a", 7, 1, "x"), ("/a", 9000, 2, "y"), ("/a", 9000, 3, "z"), ("/b", 0, 4, "x"), ("/c", 5, 5, "x")]
    expected = corpus.with_dense_numbers(spark.createDataFrame(delivered, columns))
    assert sorted((r["file_path"], r["line_no"], r["text"]) for r in expected.collect()) == [
        ("/a", 0, "x"), ("/a", 1, "y"), ("/a", 2, "z"), ("/b", 0, "x"), ("/c", 0, "x"),
    ]
    found = [("/a", 0, 0, "x"), ("/a", 1, 0, "z"), ("/a", 2, 0, "y"), ("/b", 0, 0, "x"), ("/d", 0, 0, "x")]
    report = corpus.differing_files(spark.createDataFrame(found, columns), expected)
    assert sorted(tuple(r) for r in report.collect()) == [("/a", 3, 3), ("/c", 0, 1), ("/d", 1, 0)]
