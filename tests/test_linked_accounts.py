"""Groups of linked ids equal those of a plain union-find."""

import os
import random
from collections import Counter

from perkline.operators.components import connected_groups, star_links
from perkline.plans import jobs
from perkline.sources.readers import read_source


def _groups(pairs):
    """The smallest id of each id's group; ``pairs`` link ids to ids or values."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        parent[root(a)] = root(b)
    least = {}
    for x in list(parent):
        if isinstance(x, int):
            least[root(x)] = min(x, least.get(root(x), x))
    return {x: least[root(x)] for x in list(parent) if isinstance(x, int)}


def test_chains_stars_rings_and_random_links(spark):
    draw = random.Random(3)
    ids = list(range(1000, 1300))
    draw.shuffle(ids)
    pairs = list(zip(ids, ids[1:])) + [(7, x) for x in range(20, 60)] + [(70, 71), (71, 72), (72, 70), (70, 71), (80, 80)]
    pairs += [(draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(120)]
    got = connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = _groups([(a, b) for a, b in pairs if a != b])
    assert len(got) == len(want)
    assert {r.id: r.group_id for r in got} == want


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_shared_values_link_to_the_smallest_member(spark):
    rows = spark.createDataFrame([(3, "x"), (1, "x"), (2, "x"), (2, "x"), (4, None), (5, None), (None, "x")], "m long, v string")
    assert sorted(map(tuple, star_links(rows, "m", "v").collect())) == [(2, 1), (3, 1)]


def test_linked_accounts_equal_union_find(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, scale)
        pairs = []
        for table, column in (("card_ownership", "loyalty_card_id"), ("transactions", "payment_account_id"),
                              ("user_events", "external_user_ref"), ("card_adds", "external_user_ref"), ("users", None)):
            rows = read_source(spark, table, folder).where("user_id IS NOT NULL")
            for r in rows.select("user_id", *[column] if column else []).distinct().collect():
                linked = column and r[1] not in (None, "")
                pairs.append((r[0], (column, r[1]) if linked else r[0]))
        want = _groups(pairs)
        sizes = Counter(want.values())
        got = [tuple(r) for r in jobs.linked_accounts(spark, folder).collect()]
        assert sorted(got) == sorted((u, g, sizes[g]) for u, g in want.items())
