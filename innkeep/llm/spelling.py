"""Group words with their likely misspellings.

A position index holds, for each place in a word and each letter, the set of
words with that letter there, as bits.  Reading one word letter by letter, a
few bit operations follow all words of the index at once: those equal so far,
and those with one letter replaced, missing or added so far, whose letters are
looked up one place further on or back.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import scratch, stored

LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word is a misspelling if the other is so many times as frequent.
RATIO = 5
#: Letters that two words share at the start or the end, if they differ in one place only.
SHARED = LEAST_LENGTH // 2
#: Words of one index, about.
BLOCK = 8192
#: Bytes of the sets followed at once.
SETS = 1 << 20


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters (``word``) of the least length occurs in all texts."""
    run = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text"):
                found.update(run.findall(lowered(text.as_py() or "")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _bit_sets(marks: np.ndarray) -> np.ndarray:
    """Rows of truth values as 64-bit words; their number is a multiple of 64."""
    return np.packbits(marks, axis=-1, bitorder="little").view(np.uint64)


def one_edit_apart(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words`` (objects, Latin-1 bytes) whose words differ by one
    letter replaced, missing or added; each pair comes in both orders."""
    lengths = np.array([len(x) for x in words], np.int64)
    for length in np.unique(lengths):
        asked, index = np.flatnonzero(lengths == length), np.flatnonzero(np.abs(lengths - length) <= 1)
        if len(index) == 1:
            continue
        spread = words[index].astype(f"S{length + 2}").view(np.uint8).reshape(len(index), -1)
        letters = np.zeros((-(-len(index) // 64) * 64, length + 2), np.uint8)
        letters[:len(index)] = spread
        known = np.unique(letters)[:, None]
        place = np.zeros(256, np.int64)
        place[known[:, 0]] = np.arange(len(known))
        sizes = np.full(len(letters), -1)
        sizes[:len(index)] = lengths[index]
        shorter, equal, longer = (_bit_sets(sizes == length + step) for step in (-1, 0, 1))
        for at in range(0, len(asked), step := max(1, SETS // (len(letters) // 8))):
            own = asked[at:at + step]
            read = place[words[own].astype(f"S{length}").view(np.uint8).reshape(len(own), -1)]
            same = np.full((len(own), len(letters) // 64), ~np.uint64(0))
            replaced, missing, added = (np.zeros_like(same) for _ in range(3))
            before, here = np.zeros((len(known), len(letters) // 64), np.uint64), _bit_sets(letters[:, 0] == known)
            for k in range(length):
                after = _bit_sets(letters[:, k + 1] == known)
                letter = read[:, k]
                match = here[letter]
                replaced = replaced & match | same & ~match
                missing = missing & before[letter] | same
                added = (added | same) & after[letter]
                same = same & match
                before, here = here, after
            found = replaced & equal | missing & shorter | (added | same) & longer
            rows, columns = np.nonzero(found)
            hits, bits = np.nonzero(np.unpackbits(found[rows, columns].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield own[rows[hits]], index[columns[hits] * 64 + bits]


def _nearest(table: pa.Table) -> pa.Table:
    """For each word of a block, its most frequent near word there and the number of them.

    Words meet in blocks by their first and by their last letters, and large
    blocks are split.  Each pair counts where it meets first.
    """
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    texts, counts = table.column("word"), table.column("n").to_numpy()
    words = np.array([x.as_py().encode("latin-1") for x in texts], object)
    start, end = np.array([x[:SHARED] for x in words]), np.array([x[-SHARED:] for x in words])
    share = table.column("share").to_numpy()
    side, low, high = (table.column(name)[0].as_py() for name in ("side", "low", "high"))
    best, near = np.full(len(words), len(words)), np.zeros(len(words), np.int64)
    for own, other in one_edit_apart(words):
        meets = start[own] == start[other] if side == 0 else (end[own] == end[other]) & (start[own] != start[other])
        meets &= (share[own] != share[other]) == (low != high)
        own, other = own[meets], other[meets]
        # Rows lie by falling count, so that the first of all near words is the most frequent.
        np.minimum.at(best, own, other)
        near += np.bincount(own, minlength=len(words))
    found = np.flatnonzero(near)
    return pa.table({"word": texts.take(pa.array(found)), "n_near": near[found], "near_n": counts[best[found]],
                     "near": texts.take(pa.array(best[found]))})


def _near_words(words: DataFrame) -> DataFrame:
    """The number of near words of each of ``words``, and the most frequent one."""
    groups = words.count() * 2 // BLOCK + 1
    sides = words.select("word", "n", F.posexplode(F.array(F.left("word", F.lit(SHARED)), F.right("word", F.lit(SHARED)))).alias("side", "part"))
    sides = sides.select("word", "n", "side", F.pmod(F.hash("part"), F.lit(groups)).alias("group"))
    # A group beyond the size of a block is cut into shares, and each two shares meet in a block of their own.
    sizes = sides.groupBy("side", "group").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("shares"))
    cut = (sides.join(sizes, ["side", "group"]).withColumn("share", F.pmod(F.xxhash64("word"), "shares"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
           .withColumn("low", F.least("share", "other")).withColumn("high", F.greatest("share", "other")))
    found = (cut.groupBy("side", "group", "low", "high")
             .applyInArrow(_nearest, "word string, n_near long, near_n long, near string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` (``text``), each with the word it is a misspelling of.

    Words are runs of Latin letters, A-Z in lower case, of LEAST_LENGTH letters
    and LEAST_COUNT occurrences (``n``) or more.  Two are near if they differ
    by one letter replaced, missing or added.  ``form`` is the most frequent
    near word (of equals the first in code-point order) if it occurs RATIO
    times as often, else null; ``root`` is where following the forms ends.
    Null, empty and letterless texts have no words.  Repeated rows count again,
    and other columns are ignored.
    """
    with scratch(docs.sparkSession) as keep:
        words = keep(word_counts(docs).filter(F.col("n") >= LEAST_COUNT))
        likely = F.col("near_n") >= RATIO * F.col("n")
        forms = keep(words.join(_near_words(words), "word", "left").select(
            "word", F.when(likely, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(likely, F.col("near_n")).alias("form_n")))
        roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
        # Counts grow by RATIO with each step, which bounds the steps; each turn doubles those taken.
        steps = math.log(max(forms.agg(F.max("n")).first()[0] or 0, LEAST_COUNT) / LEAST_COUNT, RATIO) + 1
        for _ in range(math.ceil(math.log2(steps))):
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        return stored(forms.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
