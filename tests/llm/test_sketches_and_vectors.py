"""Document sketches, whitening and hard negatives against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from perkflow.llm import document_sketch as S
from perkflow.llm import hard_negatives as H
from perkflow.llm import whitening as W


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def resemblance(left, right) -> float:
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_sketches_of_all_hashes_are_exact(spark):
    rng = random.Random(5)
    long = " ".join(rng.choices("abcdefgh", k=400))
    pairs = [(None, ""), (None, "x"), ("", " \n\t "), ("a b", "A\tB"), ("a b", "a b c"), ("a b c d e f", "a b c d e"), (long, long[:300]),
             (long, long[200:] + " end"), ("é è", "É\n\nè")]
    rows = spark.createDataFrame(pairs, "left string, right string").select(
        "*", S.sketch(F.col("left"), 1.0).alias("l"), S.sketch(F.col("right"), 1.0).alias("r")).select(
        "*", S.resemblance(F.col("l"), F.col("r")).alias("near"), S.containment(F.col("r"), F.col("l")).alias("held")).collect()
    for row in rows:
        assert row["near"] == pytest.approx(resemblance(row["left"], row["right"]))
        part, whole = shingles(row["right"]), shingles(row["left"])
        assert row["held"] == pytest.approx(len(part & whole) / len(part) if part else 1.0)


def test_sketches_estimate_merge_and_agree_on_equal_texts(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    whole = " ".join(rng.choices(words, k=40_000))
    part = " ".join(whole.split()[:2000]) + " " + " ".join(rng.choices(words, k=2000))
    row = spark.createDataFrame([(whole, part)], "whole string, part string").select(
        S.sketch(F.col("whole")).alias("w"), S.sketch(F.col("part")).alias("p"),
        S.sketch(F.upper(F.regexp_replace("whole", " ", " \n"))).alias("again")).select(
        "*", S.containment(F.col("p"), F.col("w")).alias("held"), S.merged(F.col("w"), F.col("p")).alias("both")).first()
    assert abs(row["held"] - 0.5) < 0.06
    assert abs(len(row["w"]) - 10_000) < 500
    assert row["w"] == row["again"] == sorted(row["w"])
    assert row["both"] == sorted({*row["w"], *row["p"]})


def vectors(rng, n: int, width: int, spread: int) -> np.ndarray:
    return 1_000_000 + rng.integers(-spread, spread, (n, width)) + rng.integers(-spread, spread, (n, 1))


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening(spark, weighted):
    rng = np.random.default_rng(3)
    found = vectors(rng, 200, 6, 50)
    found[:120] = found[0]  # one very common vector
    rows = [(i, v.tolist(), i) for i, v in enumerate(found)] + [(900, None, 0), (901, [1, None, 3, 4, 5, 6], 0), (902, [1, 2], 0), (3, found[3].tolist(), 1)]
    out = W.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, key int"), components=4, weighted=weighted).toPandas()
    used = np.vstack([found, found[3]])
    fitted = used if weighted else np.unique(used, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    assert len(out) == 201 * 4 and set(out["n"]) == {n} and out["identity_error"].max() < 1e-9
    centred = (fitted * n - sums) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 5):
        some = out[out["component"] == component].drop_duplicates("id").sort_values("id")
        want = (found * n - sums) / n @ axes[:, -component] / np.sqrt(variances[-component])
        got = some["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ want), want)
        assert np.allclose(some["explained"], variances[-component] / variances.sum())
        assert some["deviation"].tolist() == ((found * n - sums) ** 2).sum(1).tolist()


def test_whitening_without_spread_or_rows(spark):
    schema = "vec_id long, vector array<long>"
    assert W.whiten(spark.createDataFrame([], schema)).count() == 0
    same = W.whiten(spark.createDataFrame([(1, [7, 8]), (2, [7, 8])], schema)).collect()
    assert len(same) == 4 and {r["whitened"] for r in same} == {0.0} and {r["identity_error"] for r in same} == {0.0}


def plain_negatives(rows, anchor_ids):
    out = set()
    for name, label, vector in (r for r in rows if r[0] in anchor_ids):
        scored = sorted(((-int(vector @ other), i, tag) for i, tag, other in rows))
        positives = [(i, -s) for s, i, tag in scored if tag == label and i != name][:5]
        for positive, score in positives:
            fitting = [(i, -s) for s, i, tag in scored if tag != label and 30 * score <= -100 * s <= 90 * score][:10]
            out |= {(name, positive, rank, i, score, s) for rank, (i, s) in enumerate(fitting, 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 7)  # several blocks of anchors
    rng = np.random.default_rng(11)
    centres = rng.integers(-200, 200, (5, 8))
    rows = [(i, int(rng.integers(0, 3)), centres[i % 5] + rng.integers(-30, 30, 8)) for i in range(400)]
    rows += [(400 + i, i % 2, rows[8][2]) for i in range(40)]  # many equal vectors
    odd = [(None, 1, [1] * 8), (990, None, [1] * 8), (991, 1, None), (992, 1, [1] * 7 + [None]), (993, 1, [1, 2])]
    table = spark.createDataFrame([(i, tag, v.tolist()) for i, tag, v in rows] + odd, "vec_id long, label int, vector array<long>")
    anchors = table.where("vec_id % 20 = 0")
    got = H.hard_negatives(table.withColumn("rank", F.lit(1)).repartition(3), anchors)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, {i for i, *_ in rows if i % 20 == 0})
    assert H.hard_negatives(table, anchors.where("false")).count() == 0
    assert H.hard_negatives(table.where("false"), anchors).count() == 0


def test_scores_beyond_floating_point_are_exact():
    vectors, anchor = np.array([[2**30, 1], [2**30, 2]]), np.array([2**30, 1])
    assert H._scores(vectors, anchor).tolist() == [2**60 + 1, 2**60 + 2]
