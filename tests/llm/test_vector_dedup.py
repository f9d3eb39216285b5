import numpy as np

from sluice.llm import vector_dedup
from sluice.llm.vector_dedup import cells, link_vectors


def brute_force(rows):
    ok = [(i, label, np.array(v, float)) for i, label, v in rows
          if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, parent = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a, x) in enumerate(ok):
        for j, b, y in ok[n + 1:]:
            if a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (links[i], root(i)) for i in links}


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rng = np.random.default_rng(4)
    rows, base = [], rng.standard_normal((40, 32))
    for i in range(900):
        near = base[i % 40] if i % 3 else base[0]
        rows.append((i, i % 2, (near + rng.standard_normal(32) * (0.05 + 0.2 * (i % 7 == 0))).tolist()))
    rows += [(1_000 + i, 1, rows[5][2]) for i in range(20)]
    rows += [(2_000, None, rows[0][2]), (2_001, 1, None), (2_002, 1, [0.0] * 32), (2_003, 1, []),
             (2_004, 1, [None] + rows[1][2][1:]), (2_005, 1, [float("nan")] * 32), (2_006, 1, rows[1][2][:5]),
             (2_007, 1, [float("inf")] * 32), (2_008, 1, (1e-100 * np.array(rows[1][2])).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS rep", "2 AS n")
    want = brute_force(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.99
    assert link_vectors(table.where("false")).count() == 0


def test_pairs_just_above_the_threshold_share_a_cell():
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    a, other = unit(rng.standard_normal((4000, 64))), rng.standard_normal((4000, 64))
    across = unit(other - (other * a).sum(1)[:, None] * a)
    cosine = rng.uniform(0.93, 0.95, 4000)[:, None]
    b = cosine * a + np.sqrt(1 - cosine ** 2) * across
    assert (cells(a) == cells(b)).any(1).mean() > 0.975
