"""Many patterns against many names: the candidate join finds exactly the pairs a full comparison finds.

Names and patterns are made up for the test; some names use characters that
match ASCII letters only case-insensitively (KELVIN SIGN, long s, dotless and
dotted i).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from revsift.operators.patterns import pattern_matches, valid_pattern
from revsift.operators.reviews import business_match

NAMES = ["Golden Wok Express", "GOLDEN WOK", "golden  wok", "ſushi Place", "Kopi Corner", "Pİzza Yard",
         "pızza hut", "Tiger Tea House & Co", "Café Wok", "Wokkk", " padded ", "ab", None]
PATTERNS = ["golden wok", "Golden Wok Express", "sushi", "kopi", "pizza", "PIZZA", "wok", "Wok+", "Pizza.*",
            "", "(", "+", "[ ]", "zz", " padded ", "(?i)tea", "& Co", "café", "xyz", None, "ab",
            r"\bwok\b", "gold(en)? wok", r"tea\.? house", "k[o0]pi", "(pizza|sushi) place", r"golden\s+wok",
            r"\x57ok", "wo{2}k", "wok|tea", "^golden", "corner$", "gOLDEN W.K", "p[iı]zza", "[^x]ushi place",
            r"\p{L}ok express", "wokk*", "wok{3}", "kopi|tea house", "golden|wok", "(a|b)|sushi", "x|.*",
            "[|]wok|corner"]


def test_candidate_join_equals_full_comparison(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "business_name STRING")
    requests = spark.createDataFrame(list(enumerate(PATTERNS)), "request_id INT, business_name STRING")
    usable = requests.filter(valid_pattern(F.col("business_name")))
    got = pattern_matches(usable, "request_id", "business_name", names, "business_name",
                          lambda name, pattern: business_match(name, pattern))
    r, n = usable.alias("r"), names.filter(F.col("business_name").isNotNull()).alias("n")
    full = r.join(n, business_match(F.col("n.business_name"), F.col("r.business_name"))).select(
        "r.request_id", F.col("n.business_name").alias("business_name"))
    got_rows = sorted(tuple(x) for x in got.collect())
    assert got_rows == sorted(tuple(x) for x in full.collect())
    by_pattern = {}
    for rid, name in got_rows:
        by_pattern.setdefault(PATTERNS[rid], set()).add(name)
    assert by_pattern["sushi"] == {"ſushi Place"}
    assert by_pattern["kopi"] == {"Kopi Corner"}
    assert by_pattern["pizza"] == {"Pİzza Yard", "pızza hut"}
    assert "xyz" not in by_pattern and None not in by_pattern

