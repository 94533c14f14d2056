"""Vector links against all pairs, and the pipeline from end to end."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from adstar.llm import common, similar_vectors


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(150, 24))
    x = np.concatenate([centres, centres[:60] + rng.normal(size=(60, 24)) * 0.2, centres[:5], centres[:5] * 3])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = {r["vec_id"]: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    got, want = sum(found[i]["n_links"] for i in range(len(x))), near.sum() - len(x)
    assert 0.9 * want <= got <= want
    assert all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(x)))
    assert all(found[len(x) + i]["n_links"] == 0 and found[len(x) + i]["kept"] for i in range(len(odd)))
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert similar_vectors.similar_vectors(nothing).count() == 0


def test_vector_links_hold_away_from_the_origin_and_in_a_large_group(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    hot = unit(rng.normal(size=(1, 48))) + unit(rng.normal(size=(500, 48))) * 0.33
    apart = unit(unit(rng.normal(size=(500, 48))) + unit(np.ones((1, 48))))
    x = unit(np.concatenate([hot, apart, apart + unit(rng.normal(size=(500, 48))) * 0.45]))
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors.similar_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()}
    near = (x @ x.T >= 0.9).sum(1) - 1
    for part in (range(500), range(500, 1500)):
        got, want = sum(found[i] for i in part), near[part].sum()
        assert want > 100 and 0.97 * want <= got <= want


def test_vectors_of_several_lengths_and_sizes_link(spark):
    rng = np.random.default_rng(10)
    rows, want = [], {}
    for length, groups in ((24, 80), (5, 60), (2, 2), (1, 1)):
        centres = rng.normal(size=(groups, length))
        vectors = np.concatenate([centres, (centres + rng.normal(size=centres.shape) * 0.1) * 1e-170, centres * 1e170, centres])
        unit = np.concatenate([centres, vectors[groups : 2 * groups] * 1e170, centres, centres])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        near = unit @ unit.T >= 0.9
        want.update({len(rows) + i: int(n) - 1 for i, n in enumerate(near.sum(1))})
        rows += [(len(rows) + i, v, "clash", 1) for i, v in enumerate(vectors.tolist())]
    found = {r["vec_id"]: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string, n long")).collect()}
    for part in (range(320), range(320, 560), range(560, len(rows))):
        got, links = sum(found[i]["n_links"] for i in part), sum(want[i] for i in part)
        assert 0.95 * links <= got <= links
    same = similar_vectors.similar_vectors(spark.createDataFrame([(4, [1.0]), (2, [3.0]), (3, None)], "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r) for r in same) == [(2, 1, 2, True), (3, 0, 3, True), (4, 1, 2, False)]


def test_keys_of_a_large_table_find_similar_vectors_away_from_the_origin():
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    x = unit(unit(rng.normal(size=(2000, 48))) + unit(np.ones((1, 48))))
    aside = rng.normal(size=x.shape)
    y = 0.9 * x + 0.19**0.5 * unit(aside - (aside * x).sum(1)[:, None] * x)
    projection = similar_vectors.learn_rotations(x)
    a, b = x @ projection > 0, y @ projection > 0
    found = np.any([(a[:, t] == b[:, t]).all(1) for t in similar_vectors.key_tables(1_000_000, projection.shape[1], 0.9)], 0)
    assert found.mean() >= 0.9


def test_components_of_a_long_chain_and_a_hub(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = dict(common.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_pipeline_keeps_clean_documents_and_hides_secrets(spark, odd):
    docs = common.table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stage(stage(spark, docs, odd), "pipeline-test")
        assert docs.columns == common.table(spark, odd, "documents").columns and docs.count() > 0
    assert docs.where(r"text rlike 'AKIA[A-Z0-9]{12,}'").count() == 0
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert ids.where("not exact").count() == 0 and ids.count() == docs.count()
