"""Which sequence lengths packing opens: full ones where pieces fit badly, and near the least cost in small cases."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

from revsift.llm.packing import Lengths, plan_bins


def cost_and_fill(counts, lengths):
    used = [(u, end - first) for first, end, u in plan_bins(dict(counts), lengths)[1] if u]
    sizes = [(min(s for s in lengths.permitted if s >= u), u, n) for u, n in used]
    assert sum(u * n for u, n in used) == sum(length * n for length, n in counts.items())
    return sum(lengths.cost(s) * n for s, _, n in sizes), sum(u * n for _, u, n in sizes) / sum(s * n for s, _, n in sizes)


def test_pieces_that_fit_badly_get_longer_sequences():
    for counts in ({600: 1000}, {1100: 1000}, {600: 500, 1100: 700}):
        assert cost_and_fill(counts, Lengths())[1] >= 0.85
    assert cost_and_fill({900: 1000, 100: 2000}, Lengths())[1] > 0.95


def test_small_cases_are_near_the_least_cost():
    lengths = Lengths((8, 16, 32), 1 / 256)

    @cache
    def least(pieces):
        """The cost of the best way to deal out the pieces: the first one with every subset of the others."""
        if not pieces:
            return 0.0
        rest, best = pieces[1:], float("inf")
        for chosen in range(1 << len(rest)):
            used = pieces[0] + sum(p for i, p in enumerate(rest) if chosen >> i & 1)
            if used <= 32:
                others = tuple(p for i, p in enumerate(rest) if not chosen >> i & 1)
                best = min(best, lengths.cost(min(s for s in lengths.permitted if s >= used)) + least(others))
        return best

    rng, ratios = random.Random(3), []
    for _ in range(60):
        pieces = tuple(sorted((rng.randint(1, 32) for _ in range(rng.randint(1, 8))), reverse=True))
        ratios.append(cost_and_fill(Counter(pieces), lengths)[0] / least(pieces))
    assert min(ratios) > 0.999 and sum(ratios) / len(ratios) < 1.1 and max(ratios) < 1.5
