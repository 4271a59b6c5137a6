"""Connected components against a plain search, and what few pairs cost."""

import random

import pytest

from tatami.llm import components
from tatami.llm.common import saved


def expected(pairs):
    root = {node: node for pair in pairs for node in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize("task_pairs", [100_000, 50])
def test_components_match_a_plain_search(spark, monkeypatch, task_pairs):
    monkeypatch.setattr(components, "TASK_PAIRS", task_pairs)
    rand = random.Random(4)
    pairs = [(rand.randrange(-200, 200), rand.randrange(-200, 200)) for _ in range(170)]
    pairs += [(k, k + 1) for k in range(1000, 1060)] + [(2000, k) for k in range(2001, 2100)] + [(5000, 5000)] + pairs[:40]
    found = components.connected(spark.createDataFrame([*pairs, (None, 1), (7000, None)], "a long, b long")).collect()
    assert len(found) == len(expected(pairs))
    assert {r["node"]: r["root"] for r in found} == expected(pairs)


def test_few_pairs_take_few_files(spark, monkeypatch):
    files = []

    def counted(df, purpose):
        table = saved(df, purpose)
        files.append(len(table.inputFiles()))
        return table

    monkeypatch.setattr(components, "saved", counted)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = spark.range(500).selectExpr("id AS a", "id DIV 2 AS b").coalesce(1)
        assert components.connected(pairs).where("root = 0").count() == 500
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(files) > 2 and max(files) == 1
