"""Links inside groups of any size, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from adpulse.llm.components import connected_components
from adpulse.llm.group_links import links_within_groups

BLOCK = 10


def _expected(groups: dict[int, list[int]]) -> dict[int, int]:
    """The smallest member each one reaches, where members of one group that differ by at most 2 are alike."""
    root = {m: m for members in groups.values() for m in members}
    changed = True
    while changed:
        changed = False
        for members in groups.values():
            for a in members:
                for b in members:
                    if abs(a - b) <= 2 and root[a] > root[b]:
                        root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("weight", [1, BLOCK])
def test_groups_larger_than_a_block_lose_no_link(spark, weight):
    def neighbours(table: pa.Table) -> pa.Table:
        groups, members, joined = (table[c].to_numpy() for c in ("group_id", "member", "joined"))
        alike = ((groups[:, None] == groups) & (joined[:, None] != joined) & (members[:, None] < members)
                 & (members[:, None] + 2 >= members))
        a, b = np.nonzero(alike)
        return pa.table({"a": pa.array(members[a], pa.int64()), "b": pa.array(members[b], pa.int64())})

    groups = {1: list(range(0, 60)),  # one chain that no block sees whole
              2: list(range(100, 160, 3)),  # nothing alike
              3: [*range(200, 230), *range(240, 265), 300],  # two large parts and a single one
              4: [400, 401], 5: [401, 402, 500], 6: [600]}
    rows = [(g, m, weight) for g, members in groups.items() for m in members]
    members = spark.createDataFrame(rows, "group_id long, member long, weight long")
    links = links_within_groups(members, lambda placed: placed, neighbours, BLOCK, BLOCK)
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert {m: got.get(m, m) for m in _expected(groups)} == _expected(groups)


def test_work_on_a_large_group_of_copies_grows_with_its_rows(spark):
    def all_alike(table: pa.Table) -> pa.Table:
        members = table["member"].to_numpy()
        places = table["place"].to_numpy()
        same = places[:-1] == places[1:]
        return pa.table({"a": pa.array(members[:-1][same], pa.int64()), "b": pa.array(members[1:][same], pa.int64())})

    compared = []

    def counted(placed):
        compared.append(placed.count())
        return placed

    members = spark.range(5_000).selectExpr("1L as group_id", "id as member", "1L as weight")
    links = links_within_groups(members, counted, all_alike, 100, 100)
    assert connected_components(links, "a", "b").select("component").distinct().count() == 1
    assert compared == [10_000, 0]
