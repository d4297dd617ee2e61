"""Saved reviews merged over several saves, stepwise means and groups of copies.  All rows here are made up."""

from __future__ import annotations

import datetime as dt
import random
from revsift.operators.saved_reviews import marked_reviews, merge_saves
from revsift.operators.stepwise import stepwise_places

PAGE_SCHEMA = "page_id BIGINT, kind STRING, place_id STRING, captured_at TIMESTAMP_NTZ, html STRING"


def block(key, name, stars, text, when):
    return (f'<div data-review-id="{key}"><span class="reviewer-name"> {name} </span>'
            f'<span aria-label="photo"></span><span aria-label="{stars} stars"></span>'
            f'<div class="review-text">{text}</div><span class="review-time">{when}</span></div>')


def test_stepwise_means_of_a_busy_place_and_of_stored_ones(spark):
    rng = random.Random(4)
    writes = [(i, "hot" if i % 4 else f"p{i % 9}", "Wok", rng.choice((1, 2, 4, 5, 5))) for i in range(4000)]
    want = {}
    for _, place, _, rating in writes:
        n, mean = want.get(place, (0, 0.0))
        want[place] = n + 1, round((mean * n + rating) / (n + 1), 2)
    schema = "write_seq bigint, place_id string, business_name string, rating int"
    old, new = (spark.createDataFrame(w, schema) for w in (writes[:300], writes[300:]))
    stored = stepwise_places(old.unionByName(spark.createDataFrame([(0, "quiet", "Cafe", 3)], schema)))
    got = {r["place_id"]: (r["num_reviews"], r["avg_rating"]) for r in stepwise_places(new, stored).collect()}
    assert got == want | {"quiet": (1, 3.0)} and got["hot"][0] > 2000


def test_each_task_passes_on_few_reviews_of_a_place(spark):
    writes = spark.range(5000).selectExpr("id AS write_seq", "string(id % 3) AS place_id", "'n' AS business_name", "5 AS rating")
    plan = stepwise_places(writes)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
