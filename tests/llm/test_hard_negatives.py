"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np

from sentimap.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def clusters(seed: int, rows: int, size: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(5, size))[draw.integers(0, 5, rows)] + draw.normal(size=(rows, size)) * 0.7) / size**0.5


def brute(rows, anchors):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], lab) for i, v, lab, _ in rows
            if None not in (i, v, lab) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, q, own in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, lab) for i, v, lab in rows if i != anchor)
        for s, pos, _ in [r for r in scored if r[2] == own][:5]:
            fit = [r for r in scored if r[2] != own and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out += [(anchor, pos, n + 1, r[1], -s, -r[0]) for n, r in enumerate(fit)]
    return sorted(out)


def found(spark, rows, anchors):
    index = hn.build_index(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted(map(tuple, hn.hard_negatives(index, index.filter(index.vec_id.isin(anchors))).collect()))


def test_results_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "_ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hn, "_ROW_BLOCK", 50)
    rows = [(i, v.tolist(), i % 3, "clash") for i, v in enumerate(clusters(1, 300, 40))]
    rows += [(400 + i, rows[5][1], i % 3, None) for i in range(30)]  # ties
    rows += [(500, None, 1, None), (501, [1.0, None], 1, None), (502, [float("nan")] * 40, 1, None),
             (503, [float("inf")] * 40, 1, None), (504, rows[0][1], None, None), (None, rows[0][1], 1, None), (505, [0.5], 2, None), (506, [], 2, None)]
    anchors = [*range(0, 300, 15), 400, 505, 506]
    assert found(spark, rows, anchors) == brute(rows, anchors)


def test_no_rows(spark):
    assert found(spark, [], [0]) == []


def test_intervals_hold_every_score_and_rule_out_far_rows():
    vectors = np.floor(256 * clusters(2, 2000, 256)).astype(np.int64)
    least, most = hn.bounds(hn.coarse(vectors[:50]), hn.encode(vectors), 256)
    scores = vectors[:50] @ vectors.T
    assert ((least <= scores) & (scores <= most)).all()
    assert (most < np.sort(scores)[:, -6, None]).mean() > 0.1
