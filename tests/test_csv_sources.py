"""Headed CSV sources: raw results text survives a write/read round trip exactly, odd values included."""

import os

from pitlane.sources.tables import RESULT_ALL, read_csv_tables, read_results_csv, read_table


def test_results_csv_round_trip(spark, odd, scratch):
    results = read_table(spark, odd, "results").select(*RESULT_ALL)
    path = os.path.join(scratch, "results_csv")
    (results.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_results_csv(spark, path)
    assert back.schema.simpleString() == results.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, results.collect()), key=str)


def test_several_tables(spark, odd, scratch):
    paths = {}
    for name in ["races", "drivers"]:
        paths[name] = os.path.join(scratch, name)
        read_table(spark, odd, name).write.option("header", True).csv(paths[name])
    tables = read_csv_tables(spark, paths)
    assert {n: t.count() for n, t in tables.items()} == {
        n: read_table(spark, odd, n).count() for n in paths}
    assert all(f.dataType.simpleString() == "string" for f in tables["races"].schema.fields)
