"""Tracks kept together, against every subset of every library. Libraries are made up."""

import random
from itertools import combinations

import pytest

from tunelake.operators.together import companion_rules, frequent_baskets, frequent_sets, least_libraries, recommend_companions


def all_frequent(libraries, least):
    counts = {}
    for own in libraries.values():
        for size in range(1, len(own) + 1):
            for part in combinations(sorted(own), size):
                counts[part] = counts.get(part, 0) + 1
    return {part: n for part, n in counts.items() if n >= least}


def expected_lists(libraries, sets, n):
    rows = []
    for email, own in libraries.items():
        best = {}
        for part, both in sets.items():
            missing = [t for t in part if t not in own]
            if len(part) > 1 and len(missing) == 1:
                given = tuple(t for t in part if t != missing[0])
                best[missing[0]] = max(best.get(missing[0], 0), both / sets[given])
        ranked = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:n]
        rows += [(email, rank, track, share) for rank, (track, share) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize("people, least, share", [(70, 5, 0.1), (30, 5, 0.1), (3, 5, 0.1), (0, 5, 0.1)])
def test_sets_and_lists_equal_brute_force(spark, people, least, share):
    rng = random.Random(people)
    groups = [[1, 2, 3, 4], [3, 5, 6], [7, 8]]
    libraries = {f"u{i}": {t for t in rng.choice(groups) if rng.random() < 0.8} | set(rng.sample(range(1, 15), 3)) for i in range(people)}
    owned = spark.createDataFrame([(e, t) for e, own in libraries.items() for t in own], "email string, track_id long")
    needed = least_libraries(owned, least, share)
    assert needed == max(5, -(-people // 10))
    baskets = frequent_baskets(owned, least, share)
    sets = frequent_sets(baskets, needed)
    want = all_frequent(libraries, needed)
    assert {tuple(r["tracks"]): r["libraries"] for r in sets.collect()} == want
    got = sorted(map(tuple, recommend_companions(baskets, companion_rules(sets), n=4).collect()))
    assert got == expected_lists(libraries, want, 4)
    assert bool(got) == (people >= 30)
