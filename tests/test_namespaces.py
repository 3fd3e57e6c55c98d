"""Copies of catalog tables are whole, independent and repeatable."""

from __future__ import annotations

from telcolake.plans import build


def test_copies_are_whole_and_stand_alone(spark, tmp_path):
    for namespace in ("copy_from", "copy_to"):
        build.create_namespace(spark, namespace, str(tmp_path))
    rows = [(1, None), (2, ""), (2, ""), (3, "x")]
    spark.createDataFrame(rows, "id int, note string").write.mode("overwrite").saveAsTable("copy_from.notes")
    for _ in range(2):
        report = build.migrate_tables(spark, ["notes", "absent"], "copy_from", "copy_to").collect()
        assert [tuple(r) for r in report] == [("notes", "migrated", 4), ("absent", "skipped", None)]
    spark.sql("DROP TABLE copy_from.notes")
    copy = spark.table("copy_to.notes")
    assert copy.dtypes == [("id", "int"), ("note", "string")]
    assert sorted(map(tuple, copy.collect()), key=repr) == sorted(rows, key=repr)
