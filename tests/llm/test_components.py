"""Components of chains, stars and rings against following the links one by one."""

import random

from fusionframe.llm import components


def plain(links):
    lead = {k: k for link in links for k in link}

    def root(k):
        while lead[k] != k:
            k = lead[k]
        return k

    for link in links:
        a, b = sorted(map(root, link))
        lead[b] = a
    return {k: root(k) for k in lead}


def test_links_of_any_shape(spark, monkeypatch):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(0, 90)] + [(200, k) for k in range(150, 400)] + [(k, 500 + (k + 1) % 40) for k in range(500, 540)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    table, want = spark.createDataFrame(links, "a long, b long"), plain([x for x in links if x[0] != x[1]])
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = components.connected_components(table)
        # Each task of a round writes a file, and few links are no work for forty tasks.
        assert len(found.inputFiles()) <= spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.node: r.component for r in found.collect()} == want and found.count() == len(want)
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    assert {r.node: r.component for r in components.connected_components(table).collect()} == want


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([(4, 4)], "a long, b long")).collect() == []
