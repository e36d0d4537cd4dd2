import random

from vitrine.operators.components import connected_components


def brute(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    loose = [(rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(45)]
    links = chain + star + loose + [(7, 7), (9, 8), (8, 9), (8, 9)]
    got = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == brute(links)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
