"""Connected components against a plain search, on graphs made up for the tests."""

import random

from gridwise.operators.components import component_labels


def found(spark, links):
    return {tuple(r) for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}


def plain(links):
    label = {n: n for link in links for n in link}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return set(label.items())


def test_components(spark):
    draw = random.Random(6)
    chain = draw.sample(range(10_000), 300)
    ring = list(range(20_000, 20_050))
    links = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), (30_000, 30_000), (5, 40_000), (5, 40_000)]
    links += [(draw.randint(50_000, 50_200), draw.randint(50_000, 50_200)) for _ in range(120)]
    draw.shuffle(links)
    assert found(spark, links) == plain(links)
    assert found(spark, []) == set()
