"""Quality rules, line deduplication, near copies, decontamination and packing against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsift.llm import decontaminate, linededup, nearjoin, packing, quality
from tests.llm.conftest import SCHEMA, odd_texts, prose


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_of_quality_rules(docs):
    rows = quality.judge(docs, F.col("doc_id")).collect()
    got = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                   r["base_failed"]) for r in rows)
    want = Counter()
    for doc_id, text in odd_texts():
        c = counted(text)
        want[(doc_id, *c, c[0] < 50 or 100 * c[4] > 50 * c[0])] += 1
    assert got == want
    assert not any(r["kept"] for r in rows if r["base_failed"])


def test_odd_histograms_are_rejected(spark):
    texts = [(i, prose(i, 200)) for i in range(60)] + [(100, prose(100, 200).replace(" ", " %$#7&* "))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(60))


def test_rare_and_unknown_languages_are_not_held_against_the_commonest(spark):
    """All texts are made up: common English words among invented ones, and the same in Cyrillic letters."""
    common = quality.COMMON_WORDS["en"].split()
    english = lambda i: " ".join(f"{w} {common[(i + k) % len(common)]}" for k, w in enumerate(prose(i, 150).split()))
    cyrillic = lambda i: prose(i, 200).translate({ord(a): b for a, b in zip("aeioulmnrst", "аеиоулмнрст")})
    symbols = lambda text: text.replace(" ", " %$#7&* ")
    texts = ([(i, english(i), "en") for i in range(60)] + [(i, cyrillic(i), "ru") for i in range(60, 63)]
             + [(70, english(70), None), (71, english(71), "en-GB"), (72, symbols(english(72)), None)])
    kept = lambda rows: {r["doc_id"] for r in quality.keep_good_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert kept(texts) == {*range(63), 70, 71}
    assert kept([t for t in texts if t[2] != "ru"] + [(80, cyrillic(80), None)]) == {*range(60), 70, 71, 80}


def test_jensen_shannon():
    p = np.array([[1.0, 0.0], [0.5, 0.5]])
    assert quality.jensen_shannon(p, np.array([[0.0, 1.0], [0.5, 0.5]])) == pytest.approx([1, 0])


def test_repeated_lines_stay_in_one_document(docs):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).lower()
    holders = defaultdict(set)
    for doc_id, text in odd_texts():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    gone = {k: max(v, key=lambda i: (i is not None, i)) for k, v in holders.items() if len(v) >= 5}
    assert gone
    want = Counter((i, "\n".join(x for x in (t or "").split("\n") if gone.get(key(x), i) == i)) for i, t in odd_texts())
    cut = linededup.drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert Counter((r["doc_id"], r["text"] or "") for r in cut.collect()) == want


def test_near_copies_against_all_pairs(spark):
    base = prose(1, 100).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:99]), " ".join([*base[:40], "new", *base[41:]]),
             " ".join([*base[:30], "a", *base[31:60], "b", *base[61:]]), prose(2, 100), "only three words", "only three words",
             None, "", "...", prose(3, 30_000)]
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
             for w in (re.findall(r"[a-z]+", (t or "").lower()) for t in texts)]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    links = [sum(bool(i != j and alike(a, b)) for j, b in enumerate(grams)) for i, a in enumerate(grams)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i]] + [group[j] for j in range(len(texts)) if alike(grams[i], grams[j])]) for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in nearjoin.near_groups(docs).collect()}
    assert [rows[i]["n_links"] for i in range(len(texts))] == links
    assert [rows[i]["class_id"] for i in range(len(texts))] == group
    assert {r["doc_id"] for r in nearjoin.one_of_each_group(docs).collect()} == set(group)


def test_large_buckets_are_compared_in_blocks(spark):
    base = prose(5, 100).split()
    texts = [(i, " ".join([*base, f"x{i}"])) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = nearjoin.near_groups(docs, nearjoin.NearRules(block_texts=7)).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, 59)}


def test_few_long_texts_in_many_blocks_are_counted_once(spark):
    base = prose(5, 100).split()
    docs = spark.createDataFrame([(i, " ".join([*base, f"x{i}"])) for i in range(6)], "doc_id bigint, text string")
    rows = nearjoin.near_groups(docs, nearjoin.NearRules(block_bytes=200)).collect()
    assert [(r["class_id"], r["n_links"]) for r in rows] == [(0, 5)] * 6


def test_symbol_junk_is_rejected_under_any_language_code(spark, docs):
    rng = np.random.default_rng(1)
    junk = " ".join("".join(rng.choice(list("0123456789#*$%&|<>"), 6)) for _ in range(300))
    russian = " ".join("".join(rng.choice(list("абвгдежзиклмнопрстуя"), 6)) for _ in range(300))
    odd = [(100 + i, text, lang, None, None, None, None, None) for i, (text, lang) in enumerate(
        [(junk, "en"), (junk, "ru"), (junk, None), (junk, "xx"), (russian, None), (russian, "ru")])]
    rows = quality.judge(spark.createDataFrame(odd, SCHEMA).unionByName(docs), F.col("doc_id")).where("doc_id >= 100")
    assert {r["doc_id"] for r in rows.collect() if r["kept"]} >= {104}
    assert not {r["doc_id"] for r in rows.collect() if r["kept"]} & {100, 101, 102, 103}


def test_benchmark_items_are_found_despite_edits(spark, docs):
    item = " ".join(prose(50, 40).split())
    edited = item.replace(item.split()[7], "zz", 1).upper()
    texts = [(1, prose(1, 90) + "\n" + item), (2, prose(2, 90) + " " + edited + ". " + prose(3, 50)), (3, prose(4, 200)),
             (4, None), (5, " ".join(item.split()[:15]))]
    rows = spark.createDataFrame([(*t, None, None, None, None, None, None) for t in texts], SCHEMA).unionByName(docs)
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short"), (None, item)], "item_id bigint, text string")
    found = decontaminate.benchmark_hits(rows, benchmark, F.col("doc_id")).where("size(item_ids) > 0").collect()
    assert {(r["doc_id"], tuple(r["item_ids"])) for r in found} == {(1, (7, 8, None)), (2, (7, 8, None))}
    assert decontaminate.clean_documents(rows, benchmark).count() == rows.count() - 2


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = ["So: what is the Capital of Peru? Lima.", "what is the capital of perugia", "what is the capital", None, "",
             "of peru", "Lima", "what is the", "capital of peru"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "what is the capital of peru"), (3, "LIMA"),
                                       (4, "?!"), (5, "")], "item_id bigint, text string")
    hits = decontaminate.benchmark_hits(docs, benchmark, F.col("doc_id")).collect()
    assert {r["doc_id"]: r["short_item_ids"] for r in hits if r["short_item_ids"]} == {0: [1, 2, 3], 6: [3]}
    assert not any(r["item_ids"] or r["fewest_edits"] is not None for r in hits)
    # Everyday phrases condemn no document.
    assert decontaminate.clean_documents(docs, benchmark).count() == len(texts)


def test_items_that_begin_alike_are_sifted_and_none_is_lost():
    """Of 3,000 items with one beginning, those in a text are found, and no other is compared in full."""
    start = "which of the following statements about the history of "
    items = [(i, start + " ".join(prose(i, 12).split())) for i in range(3000)]
    pieces = decontaminate.ItemPieces(items, decontaminate.EditRules())
    edited = items[77][1].replace("statements", "statement").replace("history", "histories")
    text = f"{(start + 'peru ') * 5}{items[5][1]} and {edited} {prose(9001, 200)}"
    data = np.frombuffer(" ".join(text.split()).encode(), np.uint8)
    want = {i for i, t in items if decontaminate.best_distance(t, data.tobytes().decode()) <= 6 * len(t) // 100}
    compared = {item for _, item, _ in pieces.hits(data)}
    assert set(decontaminate.items_in(data, pieces)) == want >= {5, 77}
    assert len(compared) < 100


def test_edit_distance():
    def plain_distance(pattern, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    for seed in range(30):
        pattern, text = prose(seed, 9), prose(seed + 1, 12) + prose(seed, 9)[3:] + "x"
        assert decontaminate.best_distance(pattern, text) == plain_distance(pattern, text)


def test_every_token_is_packed_once(docs):
    lengths = packing.Lengths(permitted=(64, 128, 512))
    bins = packing.pack(docs, packing.count_tokens(docs["text"]), lengths).collect()
    packed = Counter()
    for b in bins:
        assert b["used"] == sum(p["n_tokens"] + 1 for p in b["pieces"])
        assert b["length"] == min(n for n in lengths.permitted if n >= b["used"])
        packed.update({p["doc_id"]: p["n_tokens"] for p in b["pieces"]})
        packed.update(())
    total = sum(sum(p["n_tokens"] for p in b["pieces"]) for b in bins)
    assert total == sum(len(re.findall(r"[^\W_]+|[^\w\s]|_", t or "")) for _, t in odd_texts())
    assert len({b["bin_id"] for b in bins}) == len(bins)


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for kept in (quality.keep_good_documents(no_docs), linededup.drop_repeated_lines(no_docs),
                 nearjoin.one_of_each_group(no_docs), decontaminate.clean_documents(no_docs, benchmark)):
        assert kept.columns == no_docs.columns and kept.count() == 0
    assert packing.pack_documents(no_docs).count() == 0


def test_digest_of_kept_lines(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = linededup.line_dedup_report(spark, str(tmp_path)).where("doc_id = 20").collect()
    assert [(r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows] == [(1, 0, hashlib.sha256(b"").hexdigest())]
