"""Near copies by the exact Jaccard similarity of word shingles: a grouped prefix join.

Two texts that share three quarters of their shingles also share one among the rarest quarter of each, its prefix.

1. Texts with equal shingle sets form a class, which takes part once.
2. The classes that hold each shingle are counted over all texts.  A class whose prefix holds only shingles of its
   own has no partner and drops out here; this settles nearly all texts of a normal corpus.
3. Classes of equal size and prefix are collapsed into one group.  Groups that share a prefix shingle and are of
   similar size are candidates.
4. Candidate groups are expanded and verified on their whole shingle sets.  In each neighbourhood the most typical
   member is compared with all others; only those it does not link need to meet the rest.

Shingles travel as packed arrays, sets are compared in blocks, and links are reported only where they join
something new, so a group of copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import Memo, forget_all_but, slices
from meterlake.llm.components import components
from meterlake.session import materialize

WORDS, PERCENT = 5, 75
#: Shingles and classes that a task packs together, and sets that meet in one block.
BATCH_SHINGLES, BATCH_CLASSES, BLOCK = 500_000, 60_000, 512
#: Shingles (4 bytes each, several times over) whose holders one task counts.
PART_SHINGLES = 10_000_000
#: Candidates (about 60 bytes each) that are sent to the texts; when there are more, the texts are shuffled to them.
BROADCAST_ROWS = 200_000
#: Places among which the members of a large group are spread.
SALTS = 64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xFF51AFD7ED558CCD], np.uint64)
_words = Memo(xxhash.xxh3_64_intdigest, 150_000)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``WORDS`` words, A-Z in lower case; ASCII white space splits.

    A text with fewer words has one shingle, all of it; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    count = max(len(words) - WORDS + 1, min(len(words), 1))
    total = np.full(count, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i, factor in enumerate(_FACTORS[:len(words)]):
        total = (total ^ (total >> np.uint64(31))) * factor + hashes[i:i + count]
    total ^= total >> np.uint64(32)
    return np.unique(total * _FACTORS[0])


def set_name(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def prefix_size(size: np.ndarray) -> np.ndarray:
    """Shingles of which one at least is shared by any text similar enough."""
    return size - -(-size * PERCENT // 100) + 1


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``PERCENT`` percent or more.

    One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach.
    Texts without words link with nothing.  Rows with a null key get a null component.  Rows may repeat; other
    columns are ignored.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    members = materialize(source.mapInArrow(_members, "doc long, size int, class binary"))
    shingles = members.agg(F.sum("size")).first()[0] or 0
    prefixes = materialize(_prefixes(source.select("text"), shingles))
    candidates = _neighbourhoods(prefixes)
    first = materialize(members.join(candidates, "class").groupBy("class").agg(
        F.min("doc").alias("doc"), F.first("place").alias("place"), F.first("own").alias("own")))
    few = first.count() <= BROADCAST_ROWS
    texts = materialize(source.join(F.broadcast(first) if few else first, "doc"))
    # One Python step makes and checks the sets: two column functions would hash every text twice, in two processes a task.
    chosen = materialize(texts.select("class", "place", "own", "text")
                         .mapInArrow(_own_sets, "class binary, place binary, own double, shingles binary")
                         .dropDuplicates(["class"]))
    roots = components(_verified(chosen))
    # A group may hold a large share of all texts: its rows meet its lowest key in several places.
    grouped = materialize(members.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumns({
        "group_": F.when(F.col("size") > 0, F.coalesce("root", "class")), "salt": F.pmod(F.xxhash64("doc"), F.lit(SALTS))}))
    salted = grouped.where("group_ is not null").groupBy("group_", "salt").agg(F.min("doc").alias("part_lowest"))
    lowest = salted.groupBy("group_").agg(F.min("part_lowest").alias("lowest"))
    return grouped.join(salted.join(lowest, "group_").drop("part_lowest"), ["group_", "salt"], "left").select(
        F.col("doc").alias(key), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("lowest", "doc")).alias("component_id"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_all_but(_words)
    for batch in slices(batches):
        sets = [*map(shingle_set, batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(map(len, sets), pa.int32()),
                                          pa.array(map(set_name, sets), pa.binary())], ["doc", "size", "class"])


def _own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every class.  Repeated keys may bring other texts along; only the class's own set counts."""
    forget_all_but(_words)
    for batch in slices(batches):
        sets = [*map(shingle_set, batch["text"].to_pylist())]
        own = [set_name(s) == name for s, name in zip(sets, batch["class"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["class"], batch["place"], batch["own"], pa.array([s.tobytes() for s in sets], pa.binary())],
            ["class", "place", "own", "shingles"]).filter(pa.array(own, pa.bool_()))


def _prefixes(texts: DataFrame, total: int) -> DataFrame:
    """``token``, ``class``, ``size``, ``own`` (shingles no other class has) and ``prefix`` (a digest of all tokens).

    A row for every prefix shingle that another class has too.  Rarest first means: held by the fewest classes.
    ``total`` is the number of shingles of all texts.
    """
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_SHINGLES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingles dealt by their upper half, with the lower half and the number of their class in the batch."""
        seen, held, number, size = set(), {}, TaskContext.get().partitionId() << 24, 0
        for batch in slices(batches):
            for value in batch["text"].to_pylist():
                shingles = shingle_set(value)
                name = set_name(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                held[name] = shingles
                size += len(shingles)
                if size >= BATCH_SHINGLES or len(held) >= BATCH_CLASSES:
                    yield _packed(held, number, parts)
                    held, number, size = {}, number + 1, 0
        if held:
            yield _packed(held, number, parts)

    packed = texts.mapInArrow(pack, "part int, batch long, tokens binary, holders binary")
    counted = packed.groupBy("part").applyInPandas(_count_holders, "batch long, part int, tokens binary, holders binary, counts binary")
    return counted.groupBy("batch").applyInPandas(_rarest, "token long, class binary, size int, own int, prefix binary")


def _packed(held: dict[bytes, np.ndarray], number: int, parts: int) -> pa.RecordBatch:
    sizes = np.fromiter(map(len, held.values()), np.int64)
    holders = np.repeat(np.arange(len(held), dtype=np.uint16), sizes)
    shingles = np.concatenate([*held.values()])
    order = np.argsort(shingles)
    shingles, holders = shingles[order], holders[order]
    part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(part, np.arange(parts + 1))
    lower = shingles.astype(np.uint32)
    used = np.flatnonzero(np.diff(ends))
    # The last row lists the classes themselves; negative parts pass through the count.
    return pa.RecordBatch.from_arrays([
        pa.array([*used, -1 - number % parts], pa.int32()), pa.array([number] * (len(used) + 1), pa.int64()),
        pa.array([lower[ends[p]:ends[p + 1]].tobytes() for p in used] + [b"".join(held)], pa.binary()),
        pa.array([holders[ends[p]:ends[p + 1]].tobytes() for p in used] + [sizes.tobytes()], pa.binary()),
    ], ["part", "batch", "tokens", "holders"])


def _count_holders(rows: pd.DataFrame) -> pd.DataFrame:
    """For every batch, its shingles of this part that several classes hold, with the number of those classes."""
    part = int(rows["part"].iloc[0])
    if part < 0:
        return rows.assign(counts=b"")[["batch", "part", "tokens", "holders", "counts"]]
    tokens = np.concatenate([np.frombuffer(t, np.uint32) for t in rows["tokens"]])
    values, counts = np.unique(tokens, return_counts=True)
    shared, counts = values[counts > 1], counts[counts > 1].astype(np.uint32)
    found = []
    for row in rows.itertuples() if len(shared) else ():
        own, holders = np.frombuffer(row.tokens, np.uint32), np.frombuffer(row.holders, np.uint16)
        at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
        keep = shared[at] == own
        if keep.any():
            found.append((row.batch, part, own[keep].tobytes(), holders[keep].tobytes(), counts[at[keep]].tobytes()))
    return pd.DataFrame(found, columns=["batch", "part", "tokens", "holders", "counts"])


def _rarest(rows: pd.DataFrame) -> pd.DataFrame:
    """Prefix shingles of the classes of one batch."""
    classes, shared = rows[rows["part"] < 0].iloc[0], rows[rows["part"] >= 0]
    names, sizes = classes["tokens"], np.frombuffer(classes["holders"], np.int64)
    join = lambda column, kind: np.concatenate([np.frombuffer(b, kind) for b in shared[column]] or [np.empty(0, kind)])
    holders, counts = join("holders", np.uint16), join("counts", np.uint32)
    tokens = np.repeat(shared["part"].to_numpy(np.int64), [len(b) // 4 for b in shared["tokens"]]) << 32 | join("tokens", np.uint32)
    order = np.lexsort((tokens, counts, holders))
    holders, tokens = holders[order].astype(np.int64), tokens[order]
    ends = np.searchsorted(holders, np.arange(len(sizes) + 1))
    own = sizes - np.diff(ends)
    wanted = np.minimum(prefix_size(sizes) - own, np.diff(ends))
    keep = np.arange(len(tokens)) - ends[holders] < wanted[holders]
    holders, tokens = holders[keep], tokens[keep]
    first = np.searchsorted(holders, np.arange(len(sizes) + 1))
    name = [names[16 * i:16 * i + 16] for i in range(len(sizes))]
    prefix = [name[i] if own[i] else xxhash.xxh3_128_digest(tokens[first[i]:first[i + 1]].tobytes()) if wanted[i] > 0 else b""
              for i in range(len(sizes))]
    return pd.DataFrame({"token": tokens, "class": [name[i] for i in holders], "size": sizes[holders].astype(np.int32),
                         "own": own[holders].astype(np.int32), "prefix": [prefix[i] for i in holders]})


def _neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """``class``, ``place`` (candidates that must be compared have the same) and ``own``; classes alone are left out."""
    # Several tasks may have packed the same class.
    classes = prefixes.groupBy("class").agg(*(F.first(c).alias(c) for c in ("size", "own", "prefix")))
    groups = classes.groupBy("size", "prefix").agg(F.min("class").alias("group_"), F.count("*").alias("n"))
    tokens = prefixes.select("token", "size", "prefix").distinct().join(groups, ["size", "prefix"])
    # Sizes that differ by less than the similarity allows fall into the same step or the next.
    step = F.floor(F.log("size") / F.log(F.lit(100 / PERCENT)) + 1e-9).cast("int")
    listed = tokens.select("token", "group_", "n", F.explode(F.array(step, step + 1)).alias("step"))
    hubs = listed.groupBy("token", "step").agg(F.min("group_").alias("hub"), F.count("*").alias("met")).where("met > 1")
    links = listed.join(hubs, ["token", "step"]).select(F.col("group_").alias("a"), F.col("hub").alias("b"))
    places = components(links).select(F.col("node").alias("group_"), F.col("root").alias("place"))
    return (groups.join(places, "group_", "left").where("place is not null or n > 1")
            .select("size", "prefix", F.coalesce("place", "group_").alias("place"))
            .join(classes, ["size", "prefix"]).select("class", "place", (F.col("own") / F.col("size")).alias("own")))


def _similar(common: np.ndarray, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
    return 100 * common >= PERCENT * (a + b - common)


def _verified(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between classes, enough to connect all that are linked."""
    typical = sets.groupBy("place").agg(F.min_by(F.struct("class", "shingles"), F.struct("own", "class")).alias("hub"),
                                        F.count("*").alias("n"))

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            return bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
        return pd.Series([similar(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    judged = materialize(sets.join(typical, "place").withColumn("linked", linked("shingles", "hub.shingles"))
                         .select("place", "class", "shingles", "n", "linked", F.col("hub.class").alias("hub")))
    rest = judged.where("not linked")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("class"), blocks(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    left = rest.groupBy("place").agg(F.count("*").alias("unlinked"))
    columns = ["place", "i", "j", "class", "shingles", "linked", "asks"]
    asking = (rest.join(left, "place").withColumns({"i": block("unlinked"), "asks": F.lit(True)})
              .withColumn("j", each("n")).select(columns))
    asked = (judged.join(left, "place").withColumns({"j": block("n"), "asks": F.lit(False)})
             .withColumn("i", each("unlinked")).select(columns))
    more = asking.unionByName(asked).groupBy("place", "i", "j").applyInPandas(_new_links, "a binary, b binary")
    return judged.where("linked").select(F.col("class").alias("a"), F.col("hub").alias("b")).unionByName(more)


def _new_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from the rows that ask to the others, leaving out those within what is already connected."""
    asking, asked = rows[rows["asks"]], rows[~rows["asks"]]
    if asking.empty or asked.empty:
        return pd.DataFrame({"a": [], "b": []})
    sets = [np.frombuffer(s, np.uint64) for s in asked["shingles"]]
    sizes, names = np.array([*map(len, sets)]), asked["class"].to_numpy()
    shingles, holders = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    shingles, holders = shingles[order], holders[order]
    # group[i]: what the i-th asked row is known to be connected with; all linked to the hub are connected
    group = np.where(asked["linked"], 0, np.arange(1, len(sets) + 1))
    found = []
    for name, packed in zip(asking["class"], asking["shingles"], strict=True):
        own = np.frombuffer(packed, np.uint64)
        start, end = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        counts = end - start
        at = np.repeat(end - np.cumsum(counts), counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero(_similar(common, len(own), sizes) & (names != name))
        met, which = np.unique(group[near], return_index=True)
        found += [(name, names[near[i]]) for i in which]
        group[np.isin(group, met)] = met[0] if len(met) else 0
    return pd.DataFrame(found, columns=["a", "b"])
