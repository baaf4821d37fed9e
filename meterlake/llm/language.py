"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word can be cut into pieces in
many ways; a forward pass adds up the probabilities of all of them, and a text scores the product over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterlake.llm.common import forget_all_but, slices

UNKNOWN = "und"
#: Letters after which the sums of the forward pass are scaled.
SCALED = 8
#: Texts whose words are scored together.
BLOCK = 500
#: Characters outside the vocabulary, and pieces that a language never showed.
RARE_PIECE = 0.1


def letters_of(word: str) -> str:
    """The word in lower case without anything but letters."""
    return word if word.isalpha() and word.islower() else "".join(filter(str.isalpha, word.lower()))


def beginnings(pieces: Iterable[str]) -> set[str]:
    """All pieces and what they start with."""
    return {piece[:size] for piece in pieces for size in range(1, len(piece) + 1)}


class PieceModel:
    """``langs`` and, per piece of letters, its probability in each of them.

    ``unseen`` holds what a single letter outside ``pieces`` counts, so that every word has a segmentation.  The
    pieces are kept as a tree of their beginnings: a beginning is found by the number of the one before its last
    letter and that letter.
    """

    def __init__(self, langs: list[str], pieces: dict[str, tuple[float, ...]], unseen: tuple[float, ...]):
        self.langs, self.reach = langs, max(map(len, pieces), default=1)
        # Shorter ones first, then by letters: numbered like this, the codes below ascend.
        starts = sorted(beginnings(pieces), key=lambda start: (len(start), start))
        numbers = {"": 0} | {start: number for number, start in enumerate(starts, 1)}
        self.codes = np.array([*(numbers[start[:-1]] << 21 | ord(start[-1]) for start in starts), np.iinfo(np.int64).max])
        self.whole = np.array([*(start in pieces for start in starts), False])
        self.chances = np.array([*(pieces.get(start, unseen) for start in starts), unseen], float)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of every word (row) in each language, over all its segmentations; zeros without letters.

        All words take the forward pass side by side, one letter a step: the sum up to a letter is handed on to the
        ends of all pieces that start there.  The sums are scaled every few letters, so a long word cannot underflow.
        """
        letters = [*map(letters_of, words)]
        sizes = np.fromiter(map(len, letters), np.int64, len(letters))
        order = np.argsort(-sizes, kind="stable")
        starts, longest = (np.cumsum(sizes) - sizes)[order], int(sizes.max(initial=0))
        points = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32).astype(np.int64)
        left = np.searchsorted(-sizes[order], -np.arange(longest + 1))  # words longer than 0, 1, 2, ... letters
        scores = np.zeros((len(words), len(self.langs)))
        sums = np.zeros((self.reach + 1, *scores.shape))  # up to this letter and the next ones, in turn
        sums[0] = 1
        for step, count in enumerate(left[:-1]):
            here = sums[step % len(sums), :count].copy()
            sums[step % len(sums)] = 0
            if step % SCALED == SCALED - 1:
                scores[:count] += np.log(here)
                sums[:, :count] /= here
                here[:] = 1
            rows, parents = np.arange(count), np.zeros(count, np.int64)
            for size in range(1, min(self.reach, longest - step) + 1):
                fit = np.searchsorted(rows, left[step + size - 1])
                rows = rows[:fit]
                codes = parents[:fit] << 21 | points[starts[rows] + step + size - 1]
                at = np.searchsorted(self.codes, codes)
                known, ends = self.codes[at] == codes, sums[(step + size) % len(sums)]
                if size == 1:
                    ends[:count] += here * self.chances[np.where(known, at, -1)]
                else:
                    whole = known & self.whole[at]
                    ends[rows[whole]] += here[rows[whole]] * self.chances[at[whole]]
                rows, parents = rows[known], at[known] + 1
                if not len(rows):
                    break
            done = slice(left[step + 1], count)
            scores[done] += np.log(sums[(step + 1) % len(sums), done])
        result = np.empty_like(scores)
        result[order] = scores
        return result

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Likeliest language of each text and its share, all languages being equally likely before."""
        split = [(text or "").split() for text in texts]
        numbers, words = pd.factorize(np.array([*chain.from_iterable(split)], object))
        scores, lettered = self.word_scores([*words]), np.array([any(map(str.isalpha, word)) for word in words], bool)
        result, start = [], 0
        for size in map(len, split):
            own, start = numbers[start:start + size], start + size
            if not self.langs or not lettered[own].any():
                result.append((UNKNOWN, 0.0))
                continue
            total = scores[own].sum(0)
            best = int(total.argmax())
            result.append((self.langs[best], float(1 / np.exp(total - total[best]).sum())))
        return result


def fit_languages(labelled: DataFrame, vocabulary: list[str], per_language: int = 2000,
                  text: str = "text", lang: str = "lang") -> PieceModel:
    """Learn piece probabilities from about ``per_language`` different labelled texts of each language.

    Copies count as one text, so a much-copied one neither crowds out the others nor is left out with all its copies.
    The texts are chosen by the hash of their content, whole texts are read, and the occurrences of every piece
    inside their words are counted in Spark; the driver gets one number per language and piece of ``vocabulary``.
    Rows without text or language teach nothing; without any, every text is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    share = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count_distinct(F.xxhash64("text"))).alias("share"))
    # One row per language, as the model itself holds: sent to the texts, which then stay where they are.
    chosen = (rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .select("lang", "text").distinct())
    known = {piece for piece in map(letters_of, vocabulary) if piece}
    starts = beginnings(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[tuple[str, str]] = Counter()
        for batch in slices(batches):
            for lang_, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words.update((lang_, word) for word in value.split())
        pieces: Counter[tuple[str, str]] = Counter()
        for (lang_, word), n in words.items():
            word = letters_of(word)
            for start in range(len(word)):
                for end in range(start + 1, len(word) + 1):
                    piece = word[start:end]
                    if piece in known:
                        pieces[lang_, piece] += n
                    elif piece not in starts:
                        break
        if pieces:
            langs, names = zip(*pieces, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(names), pa.array(pieces.values(), pa.int64())],
                                             ["lang", "piece", "n"])

    counted = (chosen.mapInArrow(count, "lang string, piece string, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counted["lang"].unique())
    table = counted.pivot_table(index="piece", columns="lang", values="n", fill_value=0.0) if langs else pd.DataFrame()
    totals = table.sum() + RARE_PIECE * (len(table) + 1)
    pieces = {piece: tuple(row) for piece, *row in ((table + RARE_PIECE) / totals).itertuples()} if langs else {}
    return PieceModel(langs, pieces, tuple(RARE_PIECE / totals[lang_] for lang_ in langs))


def identify(spark: SparkSession, model: PieceModel):
    """Column function text -> struct(lang_pred, score); null texts and texts without letters are ``und``, 0."""
    shared = spark.sparkContext.broadcast(model)  # a number per language and piece of the vocabulary

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_all_but()
        for texts in batches:
            found = [row for at in range(0, len(texts), BLOCK) for row in shared.value.predict(texts[at:at + BLOCK].to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                              pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    return predict


def read_vocabulary(path: str) -> list[str]:
    """Pieces of a public SentencePiece model file."""
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]
