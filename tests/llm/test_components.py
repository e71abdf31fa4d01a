import random

from ratingflow.llm.components import connected_components


def test_least_reachable_node(spark):
    rng = random.Random(3)
    order = rng.sample(range(-500, 500), 60)
    links = list(zip(order, order[1:]))  # one long path
    links += [(1000, 1000 + i) for i in range(1, 40)] + [(2000, 2001), (2001, 2000), (3000, 3000)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: min(order) for n in order} | {1000 + i: 1000 for i in range(40)} | {2000: 2000, 2001: 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
