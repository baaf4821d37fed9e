"""Vector mining and compression, and random shards, against plain versions of themselves on rows made up here."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import hard_negatives, sharding, vector_codes
from meterlake.llm.common import run_folder

VECTORS = "id long, label int, terms array<long>"


def clustered(count, width, seed):
    """Vectors around a few centres, of lengths from 1 to 300, with exact copies."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    rows = centres[draw.integers(0, 6, count)] + 0.15 * draw.normal(size=(count, width))
    rows *= draw.uniform(1, 300, (count, 1)) / np.linalg.norm(rows, axis=1, keepdims=True)
    rows[count // 2:count // 2 + 9] = rows[0]
    return np.floor(rows).astype(np.int64)


def plain_hard_negatives(rows, anchors, k=5):
    found = []
    best = lambda some: sorted(some, key=lambda s: (-s[0], s[1]))[:k]
    for anchor, label, terms in anchors:
        scores = [(sum(a * b for a, b in zip(terms, t)), i, lab) for i, lab, t in rows if i != anchor]
        for score, positive, _ in best(s for s in scores if s[2] == label):
            fit = best(s for s in scores if s[2] != label and 80 * score <= 100 * s[0] <= 100 * score)
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def test_feasible_rows_hold_all_that_reach_the_score():
    terms = clustered(3000, 8, 1)
    bucket = hard_negatives.make_bucket(np.arange(3000), np.zeros(3000), [*terms])
    left = 0
    for anchor in terms[:50]:
        scores = terms @ anchor
        for least in np.quantile(scores, [0.9, 0.999]).astype(int):
            rows = hard_negatives.feasible(bucket, anchor, least)
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
            left += len(rows)
        assert len(hard_negatives.feasible(bucket, anchor, -5)) == 3000
        assert not len(hard_negatives.feasible(bucket, anchor, 10 ** 9))
    assert left < 0.5 * 100 * 3000  # coordinates alone rule most rows out


@pytest.mark.parametrize("bucket_rows", [4096, 40])
def test_hard_negatives(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rows = [(i, int(i % 3), [int(x) for x in t]) for i, t in enumerate(clustered(400, 6, 2))]
    rows += [(900, 1, [5]), (901, 1, []), (902, 9, [4, 4]), (903, 1, [0] * 6), (904, 0, [-3, 200, 1, 1, 1, 1, 7])]
    odd = [(None, 1, [1]), (905, None, [1]), (906, 1, None), (902, 9, [4, 4])]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("score", F.lit(1)).withColumn("block", F.lit(1))
    got = hard_negatives.mine_hard_negatives(table, table.where("id % 20 = 0 or id > 899"))
    assert sorted(map(tuple, got.collect())) == plain_hard_negatives(rows, [r for r in rows if r[0] % 20 == 0 or r[0] > 899])
    assert hard_negatives.mine_hard_negatives(table.where("false"), table).isEmpty()
    assert hard_negatives.mine_hard_negatives(table, table.where("false")).isEmpty()


def plain_codes(terms, parts, entries, rounds):
    split = terms.reshape(len(terms), parts, -1).transpose(1, 0, 2)
    books = split[:, :entries].copy()
    nearest = lambda: [((p[:, None] - b) ** 2).sum(2).argmin(1) for p, b in zip(split, books)]
    for _ in range(rounds):
        for p, b, codes in zip(split, books, nearest()):
            for entry in set(codes):
                b[entry] = p[codes == entry].sum(0) // (codes == entry).sum()
    codes = nearest()
    return np.stack(codes, 1), sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(split, books, codes)), books


@pytest.mark.parametrize("count, block_rows", [(2500, 10_000), (700, 90), (17, 5), (1, 1)])
def test_codes_and_codebooks(spark, monkeypatch, count, block_rows):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block_rows)
    terms = clustered(max(count, 12), 12, count)[:count]
    terms[:, 4:8] //= 100  # many equal parts, and equal entries
    want = plain_codes(terms, 3, 40, 2)
    table = spark.createDataFrame([(i, 1, t.tolist()) for i, t in enumerate(terms)] + [(None, 1, [1]), (7, 1, None)], VECTORS)
    coded, books = vector_codes.compress(table.withColumn("rows", F.lit("x")).withColumn("error", F.lit(0)), 3, 40, 2)
    assert (books == want[2]).all()
    assert sorted((r.id, [*r.codes], r.error, r.rows) for r in coded.collect()) == [
        (i, c.tolist(), e, "x") for i, (c, e) in enumerate(zip(*want[:2]))]


def test_codes_of_uneven_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, 1, [5, 6, 7]), (2, 1, []), (2, 2, [5])], VECTORS)
    coded, books = vector_codes.compress(table, parts=2, entries=2, rounds=1)
    assert books.tolist() == [[[5, 6], [2, 0]], [[7, 0], [0, 0]]]  # zeros fill up; the two rows with id 2 both count
    assert sorted((r.id, r.label, r.codes.hex(), r.error) for r in coded.collect()) == [
        (1, 1, "0000", 0), (2, 1, "0101", 4), (2, 2, "0101", 9)]
    coded, books = vector_codes.compress(table.where("false"))
    assert coded.isEmpty() and not books.size


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_shards_are_even_and_hold_every_row(spark, count):
    texts = [None, "", "é" * 40_000, "copy", "copy"]  # made up: missing, empty, long and repeated texts
    rows = [(i if i % 50 else None, texts[i % 5], "s") for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = [sharding.write_shards(docs, run_folder(spark, "shards-test"), 8, seed, bucket_bytes=1 << 20).collect()
           for seed in (1, 1, 2)]
    for found in got:
        assert collections.Counter((r.doc_id, r.text) for r in found) == collections.Counter(r[:2] for r in rows)
        sizes = [sum(r.shard == shard for r in found) for shard in range(8)]
        assert max(sizes) - min(sizes) <= 1
        assert sorted((r.shard, r.slot) for r in found) == [(s, n) for s, size in enumerate(sizes) for n in range(size)]
    places = [{r.doc_id: (r.shard, r.slot) for r in found if r.doc_id} for found in got]
    assert places[0] == places[1] and (count < 10 or places[0] != places[2])
    if count == 1000:  # neighbours in the table are spread over the shards, copies included
        near = sum(places[0][i][0] == places[0][i + 1][0] for i in range(1, 999) if i % 50 and (i + 1) % 50)
        assert near < 250
