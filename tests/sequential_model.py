"""A small, slow model of the clustering, used as a test oracle.

All-pairs distances in exact decimals, components of core points by
union-find, and the survival rule over components in ascending id.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal


def distance(p: dict, q: dict, metric: str = "support") -> Decimal:
    """Support or L1 distance of two {cell: prob} maps with exact decimals."""
    shared = set(p) & set(q)
    mp, mq = sum(p.values(), Decimal(0)), sum(q.values(), Decimal(0))
    if metric == "l1":
        return mp + mq - 2 * sum((min(p[c], q[c]) for c in shared), Decimal(0))
    return mp + mq - sum((p[c] + q[c] for c in shared), Decimal(0))


def neighbours(points: dict, eps: Decimal, metric: str = "support") -> dict:
    """{id: sorted neighbour ids}, self included, brute force."""
    ids = sorted(points)
    out = {i: [] for i in ids}
    for x, i in enumerate(ids):
        out[i].append(i)
        for j in ids[x + 1:]:
            if distance(points[i], points[j], metric) <= eps:
                out[i].append(j)
                out[j].append(i)
    return {i: sorted(v) for i, v in out.items()}


def core_groups(near: dict, min_pts: int) -> dict:
    """{smallest core id: core ids} of the components that cores form through each other."""
    cores = {p for p, others in near.items() if len(others) >= min_pts}
    parent = {p: p for p in cores}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for p in cores:
        for q in cores.intersection(near[p]):
            low, high = sorted((root(p), root(q)))
            parent[high] = low
    groups = defaultdict(set)
    for p in cores:
        groups[root(p)].add(p)
    return groups


def clusters(points: dict, eps, min_pts: int, metric: str = "support", disband: bool = False) -> dict:
    """{point_id: cluster_id}; noise is absent.

    Components take their turn by ascending id. One takes all points its
    cores reach that no earlier one holds. With ``disband`` it survives only
    with at least ``min_pts`` points, and leaves them to later ones otherwise.
    """
    return clusters_among(neighbours(points, Decimal(str(eps)), metric), min_pts, disband)


def clusters_among(near: dict, min_pts: int, disband: bool = False) -> dict:
    """The clusters of given neighbour lists (see ``clusters``)."""
    held = {}
    for name, cores in sorted(core_groups(near, min_pts).items()):
        free = {q for p in cores for q in near[p]} - held.keys()
        if not disband or len(free) >= min_pts:
            held |= dict.fromkeys(free, name)
    return held


def degrees(points: dict, eps, metric: str = "support") -> dict:
    nb = neighbours(points, Decimal(str(eps)), metric)
    return {i: len(v) for i, v in nb.items()}


def group_points(rows) -> dict:
    """{space: {point: {cell: prob}}} from (space, point, cell, prob) rows."""
    spaces = defaultdict(dict)
    for space, point, cell, prob in rows:
        spaces[space].setdefault(point, {})[cell] = Decimal(str(prob))
    return spaces


def slab_clusters(pts: dict, eps, min_pts: int, metric: str, axis: int, splits: list, cell_size: int):
    """The parallel clustering: ``([(slab, local_id, point)], {point: cluster_id})``.

    Slabs by the expected position on ``axis``, points just above each split
    copied into the slab below, a plain clustering per slab, local clusters sharing
    a point united, groups under ``min_pts`` distinct points dropped.
    """
    slabs = defaultdict(set)
    for p, cells in pts.items():
        if any(len(c) <= axis for c in cells):
            continue
        x = sum((Decimal(c[axis][0] + c[axis][1]) * pr for c, pr in cells.items()), Decimal(0)) / 2
        own = sum(1 for s in splits if s <= x)
        slabs[own].add(p)
        for i, s in enumerate(splits):
            if own == i + 1 and s <= x <= s + cell_size:
                slabs[i].add(p)
    parent = {}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    owner = {}
    members = defaultdict(set)
    local_rows = []
    for slab, ids in slabs.items():
        for p, local in clusters({p: pts[p] for p in ids}, eps, min_pts, metric).items():
            node = (slab, local)
            local_rows.append((slab, local, p))
            parent.setdefault(node, node)
            members[node].add(p)
            if p in owner:
                a, b = find(owner[p]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            owner[p] = node
    groups = defaultdict(set)
    names = defaultdict(list)
    for node, ids in members.items():
        root = find(node)
        groups[root] |= ids
        names[root].append(node[1])
    merged = {p: min(names[root]) for root, ids in groups.items() if len(ids) >= min_pts for p in ids}
    return local_rows, merged
