import random

from corpusmill.llm.components import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(6)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 900)] + [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    links += [(7, 7), (None, 3), (160, 100), (-5, 101)]
    group = {k: k for pair in links if None not in pair and pair[0] != pair[1] for k in pair}
    for _ in range(200):
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == group and len(got) == len(group)
