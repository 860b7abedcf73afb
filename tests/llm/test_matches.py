"""Joins of texts with a table that only some of them have a key in."""

from rankfold.llm.matches import left_join_few, split_by_match


def test_a_join_with_few_matches_moves_few_rows_and_loses_none(spark):
    texts = spark.range(0, 4000).selectExpr("if(id % 1000 = 7, null, id % 3900) as doc_id", "concat('text ', id) as text")
    marks = spark.range(0, 4000, 10).selectExpr("id as doc_id", "id * 2 as mark").union(
        spark.createDataFrame([(30, 1), (None, 2)], "doc_id long, mark long"))
    plain = texts.join(marks, "doc_id", "left")
    joined = left_join_few(texts, marks, ["doc_id"])
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    possible, alone = split_by_match(texts, marks, ["doc_id"])
    assert possible.count() + alone.count() == 4000
    assert alone.join(marks, "doc_id").isEmpty()
    assert possible.count() < 1000


def test_a_full_bitmap_and_an_empty_table_still_join_right(spark):
    texts = spark.range(0, 100000).withColumnRenamed("id", "doc_id")
    marks = spark.range(0, 50000).selectExpr("id as doc_id", "id as mark")
    possible, alone = split_by_match(texts, marks, ["doc_id"], limit=4096)
    assert possible.join(marks, "doc_id").count() == 50000 and alone.join(marks, "doc_id").isEmpty()
    assert left_join_few(texts, marks.limit(0), ["doc_id"]).where("mark is null").count() == 100000
