"""Codes of few categories are looked up inside each row."""

from __future__ import annotations

from revsift.plans.text import encode_by_rank


def test_a_common_category_gathers_no_rows_in_one_task(spark, capsys):
    df = spark.createDataFrame([(1, "taste"), (2, None), (3, "menu"), (4, "taste"), (5, "Ärger")], "id INT, category STRING")
    coded = encode_by_rank(df, "category", "code")
    assert sorted(map(tuple, coded.select("id", "code").collect())) == [(1, 1), (2, -1), (3, 0), (4, 1), (5, 2)]
    coded.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
