import numpy as np

from revsift.llm.keyindex import KeyCounter, KeyIndex


def test_lookups_tell_known_keys_from_unknown_ones():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(-1, 1 << 62, 5000))
    asked = np.concatenate((rng.permutation(keys), rng.integers(0, 1 << 62, 500), [keys.max() + 1]))
    places, unknown = KeyIndex(keys).find(asked)
    assert set(unknown.tolist()) == set(np.flatnonzero(~np.isin(asked, keys)).tolist())
    known = np.setdiff1d(np.arange(len(asked)), unknown)
    assert (keys[places[known]] == asked[known]).all()
    assert KeyIndex(keys[:0]).find(asked)[1].tolist() == list(range(len(asked)))


def test_counts_of_many_batches():
    rng = np.random.default_rng(3)
    batches = [(rng.integers(0, 300 * (i + 1), 400), rng.random(400) < 0.8) for i in range(9)] + [(np.empty(0, np.int64), np.empty(0, bool))]
    counter = KeyCounter()
    for keys, weights in batches:
        counter.add(keys, weights)
    keys, weights = (np.concatenate(x) for x in zip(*batches))
    found, counts = counter.totals()
    assert found.tolist() == np.unique(keys).tolist()
    assert counts.tolist() == [int(weights[keys == k].sum()) for k in found]
