import random

from cdmspark.llm.components import connected_components

from .helpers import components


def test_components_equal_plain_search(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    links = [(r.randrange(200), r.randrange(200)) for _ in range(120)] + chain + [(7, 7)]
    links += [(500, 600 + i) for i in range(30)] + [(900, 700 + i) for i in range(30)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    real = [x for x in links if x[0] != x[1]]
    nodes = {n for x in real for n in x}
    assert sorted(map(tuple, found.collect())) == sorted(components(nodes, real).items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
