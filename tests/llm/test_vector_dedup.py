"""Near-duplicate vectors against a comparison of all with all."""

import numpy as np
import pytest

from fleetlens.llm import vector_dedup
from fleetlens.llm.links import components, smallest_reached


def plain_links(vectors, threshold=0.9):
    units = vector_dedup.unit(np.array(vectors))
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    return near.sum(axis=1), smallest_reached(*np.nonzero(near), len(units))


def clustered(seed, groups, alone, dims):
    random = np.random.default_rng(seed)
    parts = [random.standard_normal((alone, dims))]
    for size, noise in groups:
        parts.append(random.standard_normal(dims) + noise * random.standard_normal((size, dims)))
    return random.permutation(np.concatenate(parts)).astype(np.float32)


@pytest.mark.parametrize("leaf_rows", [2048, 60])
def test_links_equal_a_comparison_of_all(spark, leaf_rows):
    vectors = clustered(1, [(300, 0.1), (40, 0.3), (40, 0.34), (3, 0.2)], 1500, 24)
    vectors = np.concatenate([vectors, vectors[:30], vectors[:30]])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, links int")
    out = vector_dedup.near_duplicate_vectors(frame, leaf_rows=leaf_rows, recall=0.9999).orderBy("vec_id").toPandas()
    links, component = plain_links(vectors)
    if leaf_rows > len(vectors) / 2:  # one leaf: nothing can be missed
        assert out.n_links.tolist() == links.tolist()
    else:
        assert (out.n_links <= links).all() and out.n_links.sum() >= 0.995 * links.sum()
    assert out.component_id.tolist() == component.tolist()
    assert out.kept.tolist() == (component == np.arange(len(vectors))).tolist()


def test_pairs_just_similar_enough_share_a_leaf():
    sample = vector_dedup.unit(np.random.default_rng(3).standard_normal((8000, 64)))
    forest = vector_dedup.grow_forest(sample, 200, 0.9, 0.99)
    assert 1 < len(forest) < 40
    random = np.random.default_rng(4)
    aside = random.standard_normal((500, 64))
    here = sample[:500]
    aside = vector_dedup.unit(aside - (aside * here).sum(axis=1, keepdims=True) * here)
    there = 0.9 * here + np.sqrt(1 - 0.81) * aside
    met = set()
    for tree in forest:
        met |= {row for row, _ in set(zip(*tree.leaves(here))) & set(zip(*tree.leaves(there)))}
        assert max(np.bincount(tree.leaves(sample)[1])) <= 200
    assert len(met) >= 0.97 * 500


def test_unusable_vectors_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]),
            (8, [2.0, 0.0]), (9, [-1.0, 0.0]), (7, [1.0, 0.0]), (None, [1.0, 0.0]), (10, [1.0]), (11, [1.0]), (12, [1e300, 1e299])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    alone = {(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)}
    assert out == alone | {(7, 4, 7, True), (8, 4, 7, False), (None, 4, 7, False), (12, 4, 7, False), (10, 1, 10, True), (11, 1, 10, False)}
    assert vector_dedup.near_duplicate_vectors(frame.where("false")).count() == 0


def test_components_of_a_star_and_a_chain(spark):
    links = [(i, 0) for i in range(1, 3000)] + [(i + 1, i) for i in range(5000, 5040)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 3000)} | {i + 1: 5000 for i in range(5000, 5040)}
