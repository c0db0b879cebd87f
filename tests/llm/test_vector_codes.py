"""Vector codes against plain integer arithmetic over all vectors and entries."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import vector_codes


def plain_codes(rows):
    """Codes, errors and codebooks of (vec_id, vector) rows, comparing everything in every round."""
    x = np.array([[int(np.floor(1024 * float(c))) for c in v] for _, v in rows], np.int64)
    x = x.reshape(len(rows), 4, -1)
    books = x[np.argsort([i for i, _ in rows], kind="stable")[:256]].transpose(1, 0, 2).copy()
    for turn in range(5):
        squared = ((x[:, :, None, :] - books[None])**2).sum(3)
        codes = squared.argmin(2)
        if turn < 4:
            for part in range(4):
                for entry in set(codes[:, part].tolist()):
                    own = x[codes[:, part] == entry, part]
                    books[part, entry] = [int(s) // len(own) for s in own.sum(0)]
    return codes, squared.min(2).sum(1), books


def made_up_vectors(n, length, seed):
    """Clustered vectors with exact copies and many ties (coarse values)."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.3, (12, length))
    x = centres[draw.integers(0, 12, n)] + draw.normal(0, 0.05, (n, length))
    x[::3] = np.round(x[::3] * 8) / 8
    x[5::7] = x[4:5]
    return x.astype(np.float32)


@pytest.mark.parametrize("n, length, seed", [(1200, 8, 1), (700, 32, 2), (90, 4, 3), (1, 4, 4)])
def test_codes_equal_comparing_everything(spark, scratch, n, length, seed):
    ids = np.random.default_rng(seed).permutation(n * 2)[:n].tolist()
    rows = list(zip(ids, made_up_vectors(n, length, seed).tolist()))
    labels = [None if i % 5 == 0 else i % 3 for i in range(n)]
    odd = [(-1, None, 1), (-2, [float("nan")] * length, 1), (-3, [float("inf")] + [0.0] * (length - 1), None), (-4, [None] * length, 2)]
    table = [(i, v, label) for (i, v), label in zip(rows, labels)] + odd
    spark.createDataFrame(table, "vec_id bigint, embedding array<float>, label int").repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = plain_codes(rows)
    by_label = {label: sum(e for e, other in zip(errors.tolist(), labels) if other == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {i: ("".join(f"{c:02x}" for c in code), error, by_label[label], digest)
                for (i, _), code, error, label in zip(rows, codes.tolist(), errors.tolist(), labels)}
    found = vector_codes.vector_codes_job(spark, scratch).collect()
    assert len(found) == n
    assert {r.vec_id: tuple(r[1:]) for r in found} == expected


def test_bounds_never_change_what_is_nearest():
    draw = np.random.default_rng(9)
    x = np.floor(draw.normal(0, 200, (3000, 6)))
    entries = np.floor(draw.normal(0, 200, (256, 6)))
    near, low, own = vector_codes.closest(x, entries, 8)
    for carried in (8, 5, 9, 2, 2):
        before, entries = entries, np.floor(entries + draw.normal(0, 6, entries.shape) * (draw.random((256, 1)) < 0.6))
        moved = np.nextafter(np.sqrt(((entries - before)**2).sum(1)).astype(np.float32), np.float32(np.inf))
        near, low, own, needed = vector_codes.reassign(x, entries, moved, near, low, carried)
        squared = vector_codes.squared_distances(x, entries)
        assert (near[:, 0] == squared.argmin(1)).all() and (own == squared.min(1)).all()
        assert (np.take_along_axis(np.sqrt(squared), near.astype(int), 1) >= low[:, :-1]).all()
        np.put_along_axis(squared, near.astype(int), np.inf, 1)
        assert (np.sqrt(squared.min(1)) >= low[:, -1]).all()


def test_no_vectors_and_vectors_of_unequal_length(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 8, "x"), (2, [0.25] * 4, "y")], "vec_id bigint, vector array<float>, code string")
    coded, books = vector_codes.compress_vectors(vectors.limit(0))
    assert coded.count() == 0 and coded.columns == ["vec_id", "vector", "code", "error"] and books.size == 0
    coded, _ = vector_codes.compress_vectors(vectors.where("vec_id = 1").withColumn("vec_id", F.lit(None).cast("bigint")))
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(None, bytes(4), 0)]
    for unusable in (vectors, vectors.where("vec_id = 1").withColumn("vector", F.array(*map(F.lit, [1.0, 2.0, 3.0]))),
                     vectors.where("vec_id = 1").withColumn("vector", F.array(*map(F.lit, [1e6] * 4)))):
        with pytest.raises(Exception):
            vector_codes.compress_vectors(unusable)[0].count()
