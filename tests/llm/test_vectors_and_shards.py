"""Vector codes, whitening and shards against plain statements, on made-up rows with odd cases."""

import math
from collections import Counter

import numpy as np
import pytest

from termledger.llm import sharding, vector_codes, whitening

WIDTH = 8
# Columns after the first three only clash with names that the operators use.
VECTORS = "vec_id long, embedding array<float>, label string, id string, vector string, near string, component string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with ties, repeated rows, null ids and labels, and some that are no vectors."""
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.4, (6, WIDTH))
    points = (centres[rng.integers(0, 6, 500)] + rng.normal(0, 0.08, (500, WIDTH))).astype(np.float32).tolist()
    rows = [(i, p, [None, "a", "b"][i % 3]) for i, p in enumerate(points)]
    rows += [rows[3], rows[3], (None, points[5], "a"), (None, points[6], None), (900, points[0], "b")]
    odd = [(901, None, "a"), (902, [None] + points[0][1:], "a"), (903, [math.nan] + points[0][1:], "b"), (904, [-math.inf] + points[0][1:], None)]
    frame = spark.createDataFrame([(*r, "x", "y", "z", "w") for r in rows + odd], VECTORS).repartition(5)
    return rows, frame


def plain_codes(rows, parts, entries, rounds):
    """Compare every part with every entry in every round."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    whole = np.floor(np.array([r[1] for r in rows], dtype=float) * 1024).astype(int)
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[order[:entries]].copy()
        for turn in range(rounds + 1):
            found = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            own = found.argmin(axis=1)
            for k in set(own.tolist()) if turn < rounds else ():
                book[k] = part[own == k].sum(axis=0) // (own == k).sum()
        codes.append(own.tolist())
        errors = errors + found.min(axis=1)
        books.append(book)
    return list(zip(*codes)), errors.tolist(), books


@pytest.mark.parametrize("entries", [3, 64])
def test_codes_equal_those_of_measuring_everything(vectors, entries):
    rows, frame = vectors
    got, books = vector_codes.encode_vectors(frame, parts=4, entries=entries)
    codes, errors, want = plain_codes(rows, 4, entries, 4)
    assert all((a == b).all() for a, b in zip(books, want))
    assert Counter((r.id, r.label, tuple(r.codes), r.error) for r in got.collect()) == Counter((r[0], r[2], c, e) for r, c, e in zip(rows, codes, errors))


def test_bounds_spare_most_measurements_and_lose_nothing():
    rng = np.random.default_rng(2)
    entries = rng.integers(-500, 500, (100, 4))
    parts = entries[rng.integers(0, 100, 3000)] + rng.integers(-40, 40, (3000, 4))
    _, bounds = vector_codes.measure_all(parts, entries, 12)
    for _ in range(5):
        new = entries + rng.integers(-6, 7, entries.shape)
        moved = np.sqrt(((new - entries) ** 2).sum(axis=1))
        best, bounds, depth = vector_codes.measure_again(parts, new, moved, bounds)
        found = vector_codes.squared_distances(parts, new)
        assert (best == found.min(axis=1)).all() and (bounds.near[:, 0] == found.argmin(axis=1)).all()
        assert (bounds.low <= np.sqrt(np.take_along_axis(found, bounds.near, axis=1)) + 1e-6).all()
        assert np.mean(np.where(depth > 12, 100, depth)) < 20
        bounds = vector_codes._forget(bounds, bounds.near.shape[1] - 1)
        entries = new


def test_equally_near_entries_take_the_lower_number():
    entries = np.array([[10], [0], [10], [0]])
    best, bounds = vector_codes.measure_all(np.array([[5], [0]]), entries, 2)
    assert best.tolist() == [25, 0] and bounds.near[:, 0].tolist() == [0, 1]
    best, bounds, _ = vector_codes.measure_again(np.array([[5], [0]]), entries, np.zeros(4), vector_codes.Bounds(np.array([[3, 2], [3, 1]]), np.zeros((2, 2)), np.zeros(2)))
    assert best.tolist() == [25, 0] and bounds.near[:, 0].tolist() == [0, 1]


def test_whitening_equals_the_plain_statement(vectors):
    rows, frame = vectors
    got = whitening.whiten_vectors(frame, components=3).collect()
    x = np.floor(np.array([r[1] for r in rows], dtype=float) * 1024).astype(int) + 100_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    exact = ((n * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert len(got) == 3 * n and {r.n for r in got} == {n}
    for k in range(3):
        mine = sorted((r.vec_id is None, r.vec_id or 0, int(r.deviation), r.whitened) for r in got if r.component == k + 1)
        sign = 1 if any(np.isclose(m[3], w) for m in mine[:1] for r, w in zip(rows, want[:, k]) if r[0] == mine[0][1]) else -1
        plain = sorted((r[0] is None, r[0] or 0, d, sign * w) for r, d, w in zip(rows, exact, want[:, k]))
        assert [m[:3] for m in mine] == [p[:3] for p in plain]
        assert np.allclose([m[3] for m in mine], [p[3] for p in plain], atol=1e-9)
        assert next(r.explained for r in got if r.component == k + 1) == pytest.approx(values[::-1][k] / values.sum(), rel=1e-9)
    assert got[0].identity_error < 1e-9


def test_squares_beyond_64_bits_are_exact():
    values = np.array([[2**49, -(2**49) + 1], [3, -5], [2**40 + 7, 2**33]])
    assert whitening._square_sums(values).tolist() == [sum(int(v) ** 2 for v in column) for column in values.T]
    assert whitening._square_sums(values * 4).tolist() == [sum(int(4 * v) ** 2 for v in column) for column in values.T]


def test_a_direction_without_variance_has_no_whitened_value(spark):
    frame = spark.createDataFrame([(k, [float(k % 4), 1.0]) for k in range(20)], "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whitening.whiten_vectors(frame).collect()}
    assert len(got) == 40 and got[0, 2].whitened is None and got[0, 2].explained == 0 and got[0, 1].explained == 1
    assert got[0, 1].whitened == pytest.approx(-1.5 / math.sqrt(1.25)) and got[0, 1].identity_error < 1e-9


def test_tables_without_vectors(spark, vectors):
    for none in (vectors[1].limit(0), vectors[1].where("vec_id > 900")):
        assert whitening.whiten_vectors(none).count() == 0
        codes, books = vector_codes.encode_vectors(none)
        assert codes.count() == 0 and books == []


DOCS = "doc_id long, text string, source string, shard string, size string, piece string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """A source with a third of all rows, many sources of one row, repeated rows, null texts, ids and sources."""
    rows = [(i, f"text é {i}" * (i % 5), "large") for i in range(300)]
    rows += [(1000 + i, None if i % 50 == 0 else "same", ["a", "b", None][i % 3]) for i in range(300)]
    rows += [(2000 + i, "x" * i, f"host {i}") for i in range(290)] + [rows[0], rows[0], (None, "no id", "a"), (None, "no id", "a"), (None, None, None)]
    return rows, spark.createDataFrame([(*r, "x", "y", "z", "w") for r in rows], DOCS).repartition(6)


@pytest.mark.parametrize("shards", [1, 8])
def test_every_document_has_a_place_in_shards_of_equal_size(docs, shards):
    import zlib

    rows, frame = docs
    got = sharding.assign_shards(frame, shards).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(shards)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_every_shard_holds_the_mixture(docs):
    """Sources of many rows are dealt in proportion; those of one row each fall on all shards by chance."""
    rows, frame = docs
    source = {i: s for i, _, s in rows}
    many = sharding.assign_shards(frame.where("source IS NULL OR source NOT LIKE 'host%'")).collect()
    found = Counter((source[r.doc_id], r.shard) for r in many)
    for name, size in Counter(source[r.doc_id] for r in many).items():
        assert all(abs(found[name, s] - size / 8) <= 2 for s in range(8))
    single = Counter(r.shard for r in sharding.assign_shards(frame).where("doc_id >= 2000").collect())
    assert all(15 <= single[s] <= 60 for s in range(8))


def test_shards_do_not_depend_on_partitions_but_on_the_seed(docs):
    frame = docs[1]
    first, again, other = (Counter(map(tuple, sharding.assign_shards(f, seed=s).collect())) for f, s in ((frame, 1), (frame.repartition(2), 1), (frame, 2)))
    assert first == again != other


def test_written_shards_give_back_every_row(spark, docs, tmp_path):
    rows, frame = docs
    sharding.write_shards(frame, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, back.select(frame.columns).collect())) == Counter((*r, "x", "y", "z", "w") for r in rows)
    counts = [r["count"] for r in back.groupBy("shard_").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1


def test_no_documents_make_no_shards(docs):
    assert sharding.assign_shards(docs[1].limit(0)).count() == 0
