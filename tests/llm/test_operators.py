"""Each text operator against a plain version of itself, on small rows made up here and on the sample tables."""

import collections
import hashlib
import os
import random
import re
import time

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm import byte_bpe, jaccard_join, jobs, line_dedup, maxscore, order_minhash, packing, token_files, warc
from meterlake.llm.common import range_bounds, run_folder
from meterlake.llm.components import components
from meterlake.llm.word_tokens import WordTokens
from meterlake.session import materialize
from meterlake.sources.tables import table_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Made-up texts: missing, empty, blank, long, repeated, without spaces, odd characters, names of special tokens.
ODD_TEXTS = [None, "", " \n\t ", "a" * 5000, "ab" * 3000, "word " * 30_000, "it's 12% é́ 가나 🤖🤖\x00\x1c x", "<|endoftext|>",
             "ΑΣ ΣΑΣ İi", "same text here", "same text here"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, key string, part int, size int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")


def test_byte_tokens_are_those_of_plain_merging(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(odd_docs, ranks).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


def test_word_tokens_are_those_of_the_library(spark, sf0001):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own, library = WordTokens(file.read()), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [r.text for r in spark.read.parquet(table_path(sf0001, "documents")).collect()]
    for text in filter(None, ODD_TEXTS + texts):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_archives_hold_all_pages_and_refer_to_the_last_copy(spark):
    rng = random.Random(1)
    copy = "<p>copy</p>" * 200
    rows = [(i, f"http://a.example/é\r\n{i}", rng.choice([copy, "short", None, "", f"page {i} é" * rng.randint(1, 900)]))
            for i in range(300)] + [(299, None, copy), (None, "x", copy)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [run_folder(spark, "warc-test") for _ in range(2)]
    files = [sorted(warc.write_archives(part, folder, file_bytes=2000).collect())
             for part, folder in zip((pages, pages.repartition(5)), folders, strict=True)]
    assert files[0] == files[1] and len(files[0]) > 8  # the same archives, however the pages were partitioned
    got = collections.Counter((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                              for r in warc.read_archives(spark, folders[0]).collect())
    last = max(i for i, _, html in rows if html == copy and i is not None)
    want = collections.Counter()
    for i, _, html in rows:
        data, again = (html or "").encode(), html == copy and i is not None and i != last
        want[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None] += 1
    assert got == want


def test_edited_texts_and_their_likeness(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in order_minhash.fingerprint_edits(odd_docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        text, following = text or "", ODD_TEXTS[i - 1] or ""  # the next smaller id, and the largest after the smallest
        half = len(text) // 2
        assert rows[i].edited == text[:len(text) - half] + following[:half] and rows[i].n_chars == len(text)
    assert rows[9].fingerprint == rows[10].fingerprint and rows[10].near_next == 1
    assert order_minhash.fingerprint_edits(no_docs).count() == 0


def test_fingerprints_follow_word_order(spark, sf0001):
    rows = order_minhash.fingerprint_edits(spark.read.parquet(table_path(sf0001, "documents"))).where("n_chars > 500").collect()
    assert sum(r.near_edited > r.near_next for r in rows) > 0.9 * len(rows)


def test_token_files_give_back_every_document(spark, odd_docs):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    folder, tokens = run_folder(spark, "tokens-test"), WordTokens(model)
    rows = token_files.write_token_files(odd_docs, model, folder, 512).orderBy("doc_id", "piece").collect()
    files = {name: np.load(os.path.join(folder.removeprefix("file://"), name)) for name in {r.file for r in rows}}
    listed = spark.read.parquet(os.path.join(folder, "manifest")).collect()
    assert {r.file for r in listed} == set(files) and sum(r.pieces for r in listed) == len(rows)
    ids = collections.defaultdict(bytes)
    for r in rows:
        assert r.sequence * 512 + r.offset in files[r.file]["resets"]
        ids[r.doc_id] += files[r.file]["ids"][r.sequence, r.offset:r.offset + r.length].astype("<u4").tobytes()
    assert ids == {i: tokens.ids(t or "") + bytes(4) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("lengths", [[], [7] * 50, [60, 40] * 9, [*range(1, 101)] * 3, [100] * 4 + [1]])
def test_plans_use_every_length_once_and_few_sequences(lengths):
    plan = packing.plan_sequences(collections.Counter(lengths), 100)
    used = collections.Counter()
    for side_by_side, times in plan:
        assert sum(side_by_side) <= 100
        for length in side_by_side:
            used[length] += times
    assert used == collections.Counter(lengths)
    assert sum(times for _, times in plan) <= -(-sum(lengths) // 100) + 1
    assert token_files.best_fit_decreasing(lengths, 100)[2] <= -(-sum(lengths) // 100) + 1


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs, no_docs):
    for docs, count in ((odd_docs, len(ODD_TEXTS)), (no_docs, 0)):
        rows = jobs.pack_documents(spark, docs).collect()
        ends = collections.defaultdict(int)
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id] and r.length <= jobs.SEQUENCE_TOKENS
            ends[r.sequence_id] += r.length
        assert all(end <= jobs.SEQUENCE_TOKENS for end in ends.values()) and len({r.doc_id for r in rows}) == count


def plain_line_dedup(docs, min_chars=40, min_docs=5):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = collections.defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    stays = lambda doc, line: len(holders.get(key(line), ())) < min_docs or doc == max(holders[key(line)])
    return {doc: "\n".join(line for line in (text or "").split("\n") if stays(doc, line)) for doc, text in docs}


def test_shared_lines(spark, sf001, odd_docs):
    for docs in (spark.read.parquet(table_path(sf001, "documents")), odd_docs):
        want = plain_line_dedup([(r.doc_id, r.text) for r in docs.collect()])
        got = line_dedup.drop_shared_lines(docs).collect()
        assert {r.doc_id: r.text for r in got} == want
        assert all(r.n_lines - r.n_dropped == r.text.count("\n") + 1 for r in got if r.text)


def plain_components(docs):
    sets = {}
    for doc, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("task_links", [500_000, 3, 0])
def test_components_of_a_path_and_a_star(spark, task_links):
    links = [(i, i + 1) for i in range(20, 50)] + [(7, i) for i in range(8, 19)] + [(3, 3), (8, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), task_links).collect()
    assert sorted(found) == [(i, 7) for i in range(7, 19)] + [(i, 20) for i in range(20, 51)]
    assert not components(spark.createDataFrame([(1, 1)], "a long, b long"), task_links).collect()


def test_near_copies(spark, odd_docs, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for doc in range(100, 190):  # edits of one text, some too far from each other to link directly
        words = base[:]
        for at in rng.sample(range(120), rng.randint(0, 6)):
            words[at] = f"x{rng.randint(0, 9)}"
        rows.append((doc, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_components(rows)
    for block in (512, 16):  # one block for all candidates, and many
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        got = jaccard_join.near_copy_groups(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert jaccard_join.near_copy_groups(docs.where("false")).count() == 0


def test_near_copies_run_one_python_step_at_a_time(spark, monkeypatch):
    """A task that runs two holds two worker processes, and they stay for all later jobs."""
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    monkeypatch.setattr(jaccard_join, "materialize", stored)
    words = [f"w{i}" for i in range(60)]
    # Key 1 repeats with another text, which must not stand in for the copy's own set.
    rows = [(1, " ".join(words)), (1, "some other text"), (2, " ".join([*words, "more"])), (3, "all alone here")]
    got = jaccard_join.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (1, 56, 1), (2, 57, 1), (3, 1, 3)]
    # Branches of a union end at their scans and run in tasks of their own; grouped steps get their rows by a shuffle.
    steps = [re.findall("ArrowEvalPython|MapInArrow|MapInPandas", branch) for plan in plans for branch in plan.split("Scan")]
    assert any(steps) and all(len(found) <= 1 for found in steps), steps


def test_nearest_vectors(spark, sf001):
    duckdb.sql(f"create or replace view embeddings as from '{table_path(sf001, 'embeddings')}'")
    got = sorted(map(tuple, jobs.nearest_vectors(spark, sf001).collect()))
    assert got == duckdb.sql(jobs.NEAREST_VECTORS_SQL).fetchall()


@pytest.mark.parametrize("scale", [1, 40])
def test_search_over_many_blocks_matches_all_products(spark, monkeypatch, scale):
    monkeypatch.setattr(maxscore, "CANDIDATES", 50)
    rng = np.random.default_rng(11)
    terms = rng.integers(-3, 4, (400, 24)) * np.where(np.arange(24) < 5, scale, 1)  # small numbers: many ties
    terms[100:130] = terms[7]
    vectors = spark.createDataFrame([(i, t.tolist()) for i, t in enumerate(terms)], "id long, terms array<long>").coalesce(1)
    got = maxscore.search(vectors, vectors.where("id % 10 = 7"), k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(7, 400, 10):
        scores = terms @ terms[q]
        others = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(others, 1)]
    assert [tuple(r) for r in got] == want


def test_search_with_odd_vectors(spark):
    rows = [(0, [1.0, -1.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [1.0]), (5, [1.0, -1.0]), (None, [1.0])]
    vectors = maxscore.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = maxscore.search(vectors, vectors.where(F.col("id") == 0)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 2 * 256 ** 2), (0, 2, 4, 256 ** 2)]
    assert maxscore.search(vectors.where("false"), vectors).count() == 0


def test_dropping_lines_takes_time_in_proportion(spark):
    # Made up: five equal documents of many different lines, of which four lose all.
    def seconds(lines):
        text = "\n".join(f"line {i} that is long enough to be removed" for i in range(lines))
        docs = spark.createDataFrame([(i, text if i else text + "\nmine") for i in range(5)], "doc_id long, text string")
        start = time.perf_counter()
        rows = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect()}
        assert rows == {0: (lines + 1, lines, "mine"), 4: (lines, 0, text)} | {i: (lines, lines, "") for i in (1, 2, 3)}
        return time.perf_counter() - start

    seconds(1000)  # warm-up
    assert seconds(100_000) < 60


def test_rows_that_share_a_key_lose_their_own_lines(spark):
    shared = "this line is shared and long enough to be removed"
    docs = spark.createDataFrame([(1, f"a\n{shared}"), (1, f"{shared}\nb"), *((i, shared) for i in range(2, 6))], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.drop_shared_lines(docs).collect()) == ["", "", "", "a", "b", shared]


def test_sampled_ranges_need_few_keys(spark):
    keys = spark.range(100_000).select(F.col("id").alias("k"))
    ends = range_bounds(keys.repartition(7), "k", 10)
    assert ends == range_bounds(keys, "k", 10) and ends[-1] == 99_999 and len(ends) == 10
    sizes = np.diff([-1, *ends])
    assert sizes.max() < 2 * 10_000 and range_bounds(keys.where("false"), "k", 10) == []
