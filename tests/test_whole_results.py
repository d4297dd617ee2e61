"""Results that must not change with the size of a table, the length of a page or an odd text."""

from __future__ import annotations

from pyspark.sql import functions as F

from revsift.operators.evaluate import flag_scores, score_summary
from revsift.operators.patterns import valid_pattern
from revsift.plans import pages
from revsift.sources.csv import read_csv, write_csv
from tests.conftest import data_dir


def test_backslashes_and_nulls_survive_csv(spark, tmp_path):
    texts = ["\\N", None, "", "\\", "\\\\N", "a\\N", '"\\N"', "line\n\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, f"{tmp_path}/data")
    assert [r["text"] for r in read_csv(spark, f"{tmp_path}/data", df.schema).orderBy("id").collect()] == texts


def test_patterns_are_judged_by_the_compiler_that_runs_them(spark):
    patterns = {"wok": True, "{": False, "wok{": False, "(?#c)wok": False, "\\Qwok": True, "(": False, None: False, "": True}
    df = spark.createDataFrame([(p,) for p in patterns], "p string")
    assert {r["p"]: r["ok"] for r in df.select("p", valid_pattern(F.col("p")).alias("ok")).collect()} == patterns


def test_summary_gives_three_truncated_percentages(spark):
    pairs = [(True, True)] * 2 + [(True, False)] + [(False, True)] * 4
    summary = score_summary(flag_scores(spark.createDataFrame(pairs, "prediction boolean, label boolean"))).first()["summary"]
    assert [word for word in summary.replace(".", " ").split() if "%" in word] == ["66%", "33%", "44%"]


def test_every_review_block_of_a_page_is_read(spark):
    folder = data_dir("sf0.01")
    fields = pages.review_fields(spark, folder).groupBy("page_id").count().agg(F.max("count")).first()[0]
    assert fields > 10 >= pages.review_blocks(spark, folder).groupBy("page_id").count().agg(F.max("count")).first()[0]
