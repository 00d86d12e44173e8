"""Toxic documents, also when their words are disguised.

A disguised word is a noisy copy of a plain one: digits and signs stand for
letters, letters repeat, blanks or dots come between them.  Each disguised
token spans a lattice of readings, and so does a run of single characters, whose
separators may be word borders or not; a Viterbi search under a letter model of
the corpus picks the likeliest.  A logistic model over restored words and word
beginnings then scores the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import byte_texts, free_name, stored

# Letters that a sign may stand for; an empty reading drops the sign.  A blank
# between single characters is a word border or nothing.
READINGS = {
    "0": ("o",), "1": ("i", "l"), "3": ("e",), "4": ("a",), "5": ("s",), "7": ("t",), "8": ("b",), "9": ("g",),
    "@": ("a",), "$": ("s",), "!": ("i", "l"), "|": ("i", "l"), "+": ("t",), "€": ("e",),
    "*": ("a", "e", "i", "o", "u", ""), ".": ("",), "-": ("",), "_": ("",), " ": ("", " "),
}
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+*])(?:[ .\-_*](?:[^\W_]|[@$!|+*])){2,}(?!\S)")
MARKS_AROUND = re.compile(r"^(?:([^\w\s])\1{2,}|[\"'(\[{<,;:.?!¿¡])+|(?:([^\w\s])\2{2,}|[\"')\]}>,;:.?!])+$")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0134578@$!|+€*._\-9]|.*(.)\1\1)")
SYMBOLS = 27  # a to z, and anything else as a word border
PREFIXES = (4, 5, 6, 7)
CACHED_TOKENS = 100_000


def letter_codes(text: bytes) -> np.ndarray:
    """a-z as 1 to 26 in either case, all else as 0."""
    data = np.frombuffer(text, np.uint8) | 32
    return np.where((data >= 97) & (data <= 122), data - 96, 0).astype(np.int64)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after the two before it, counted over every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                for start in range(0, len(text), 1 << 18):
                    c = letter_codes(b" " + text[max(0, start - 1) : start + (1 << 18) + 1] + b" ")
                    total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=len(total))
        at = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    counts = np.full(SYMBOLS**3, 0.5)
    for r in docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] += r["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, letters: np.ndarray) -> str:
    """The likeliest plain reading of one token, or of single characters with blanks between, under the letter model.

    Three or more equal letters stand for one or two of them.  Readings are
    compared by their mean over letters, so that dropping signs isn't free.
    """
    # By the last two letters: score, number of letters, and the reading as (all before, last part).
    best: dict[tuple[int, int], tuple[float, int, tuple | None]] = {(0, 0): (0.0, 0, None)}
    for char, run in groupby(word):
        n = len(list(run))
        plain = READINGS.get(char, (char,))
        options = {p * k for p in plain for k in ((1, 2) if n > 2 else (n,))}
        after: dict[tuple[int, int], tuple[float, int, tuple | None]] = {}
        for state, (score, size, parts) in best.items():
            for option in options:
                (a, b), total = state, score
                for letter in option:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    total += letters[a, b, c]
                    a, b = b, c
                if (a, b) not in after or total > after[a, b][0]:
                    after[a, b] = (total, size + len(option.strip()), (parts, option))
        best = after

    def mean(reading: tuple[tuple[int, int], tuple[float, int, tuple | None]]) -> float:
        (a, b), (score, size, _) = reading
        return (score + letters[a, b, 0]) / (size + 1)

    parts, text = max(best.items(), key=mean)[1][2], []
    while parts:
        parts, last = parts
        text.append(last)
    return "".join(reversed(text))


def restored_words(text: str, plain: Callable[[str], str]) -> set[str]:
    """The distinct words of a text after ``plain`` has read each token and each run of single characters."""
    tokens = set(text.split())
    words = set(map(plain, tokens))
    if sum(len(t) == 1 for t in tokens) > 1 or any(len(t) > 4 and t[1] in ".-_*" for t in tokens):
        for run in {" ".join(m[0][::2]) for m in SPACED.finditer(text)}:
            words.update(plain(run).split())
    return words


def _reader(letters: np.ndarray) -> Callable[[str], str]:
    """Reads one token, and remembers what it has read lately."""
    seen: dict[str, str] = {}

    def plain(token: str) -> str:
        if (word := seen.get(token)) is None:
            spaced = " " in token
            word = token if spaced or token.isalpha() else MARKS_AROUND.sub("", token)
            if spaced or DISGUISED.match(word):
                word = restore(word, letters)
            if len(seen) > CACHED_TOKENS:
                seen.clear()
            seen[token] = word
        return word

    return plain


def word_cues(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings."""
    return [word + "$", *(word[:k] for k in PREFIXES if len(word) >= k)]


def _choose_cues(sample: DataFrame, letters: np.ndarray, most: int) -> list[str]:
    """Cues that toxic texts hold much more often than others, at most ``most``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, held = _reader(letters), (Counter(), Counter())
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([*held[0], *held[1]], pa.string()), pa.array([0] * len(held[0]) + [1] * len(held[1]), pa.int64()), pa.array([*held[0].values(), *held[1].values()], pa.int64())], names=["cue", "toxic", "n"])
        for batch in batches:
            for text, toxic in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist()):
                held[toxic].update({c for w in restored_words(text.decode().lower(), plain) for c in word_cues(w)})
                if len(held[0]) > 200_000:
                    yield flush()
                    held = (Counter(), Counter())
        yield flush()

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    odds = F.log((F.col("t") + 0.1) / (size.get(1, 0) + 0.2)) - F.log((F.col("c") + 0.5) / (size.get(0, 0) + 1.0))
    counts = sample.select("text", "toxic").mapInArrow(run, "cue string, toxic long, n long").groupBy("cue").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c")
    )
    ranked = counts.withColumn("odds", odds).where("t >= 4 AND odds > 1").orderBy(F.desc(F.col("t") * F.col("odds")), "cue")
    return [r["cue"] for r in ranked.select("cue").limit(most).collect()]


def _cue_finder(cues: dict[str, int], letters: np.ndarray) -> Callable[[bytes], tuple[list[int], int]]:
    """Finds the cues of a text, and how many different words carry one."""
    plain = _reader(letters)
    starts = {c[: PREFIXES[0]] for c in cues} | {c[:-1] for c in cues if c.endswith("$")}

    def find(text: bytes) -> tuple[list[int], int]:
        found: set[int] = set()
        carriers = 0
        for word in restored_words(text.decode().lower(), plain):
            if word[: PREFIXES[0]] in starts:
                own = [cues[c] for c in word_cues(word) if c in cues]
                found.update(own)
                carriers += bool(own)
        return sorted(found), carriers

    return find


def _dense(carriers: int, size: int) -> tuple[float, float, float, float]:
    return 1.0, min(carriers, 8) / 4, min(carriers, 3) / 3, np.log1p(size) / 10


def fit_logistic(rows: list[tuple[list[int], tuple[float, ...]]], labels: np.ndarray, cues: int, ridge: float = 0.5, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights of cues and of the dense inputs, by accelerated gradient steps."""
    if not rows:
        return np.zeros(cues), np.zeros(4)
    doc = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    cue = np.array([c for r in rows for c in r[0]], np.int64)
    dense = np.array([r[1] for r in rows])
    weights = ahead = np.zeros(cues + dense.shape[1])
    curve = np.ones(cues + dense.shape[1])  # turns towards the steepest direction, whose curvature sets the step
    for _ in range(20):
        side = dense @ curve[cues:] + np.bincount(doc, curve[cue], len(rows))
        curve = np.concatenate([np.bincount(cue, side[doc], cues), dense.T @ side])
        steepest = np.linalg.norm(curve)
        curve /= steepest
    step = 1 / (0.3 * steepest + ridge)
    for i in range(rounds):
        margin = dense @ ahead[cues:] + np.bincount(doc, ahead[cue], len(rows))
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.concatenate([np.bincount(cue, error[doc], cues), dense.T @ error]) + ridge * ahead
        before, weights = weights, ahead - step * slope
        ahead = weights + i / (i + 3) * (weights - before)
    return weights[:cues], weights[cues:]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, most_rows: int = 24_000, most_cues: int = 2_000, threshold: float = 0.7) -> DataFrame:
    """``docs`` with a last struct column ``toxicity (score, predicted)``.

    ``labels (doc_id, toxic)`` teach only where ``learn`` holds on them, and at
    most ``most_rows`` of those, taken by the hash of their id.  Of several texts
    under one id the first in order teaches.  The ``most_cues`` most telling words
    and word pieces are weighed.  Null labels and ids teach nothing.  Null texts
    score as empty ones.  Without any usable label every score is one half.
    """
    letters = letter_model(docs)
    taught = (
        labels.where(learn).where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(taught), "doc_id")
    # A fixed number of parts, as reading disguised words is slow and the sample small.
    texts = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
    sample = stored(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "labelled")
    cues = {c: i for i, c in enumerate(_choose_cues(sample, letters, most_cues))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _cue_finder(cues, letters)
        for batch in batches:
            found = [(*find(t), len(t)) for t in byte_texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(x, k) for x, k in zip(zip(*found), (pa.list_(pa.int64()), pa.int64(), pa.int64())))], names=["toxic", "cues", "carriers", "size"])

    rows = sample.select("text", "toxic").mapInArrow(encode, "toxic long, cues array<long>, carriers long, size long").collect()
    sparse, dense = fit_logistic([(r["cues"], _dense(r["carriers"], r["size"])) for r in rows], np.array([r["toxic"] for r in rows], float), len(cues))
    text_at, added = docs.columns.index("text"), free_name(docs, "toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _cue_finder(cues, letters)
        for batch in batches:
            margins = []
            for text in byte_texts(batch.column(text_at)):
                found, carriers = find(text)
                margins.append(sparse[found].sum() + np.dot(dense, _dense(carriers, len(text))))
            score = 1 / (1 + np.exp(-np.array(margins)))
            toxicity = pa.StructArray.from_arrays([pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["score", "predicted"])
            yield pa.RecordBatch.from_arrays([*batch.columns, toxicity], names=[*batch.schema.names, added])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {added} struct<score: double, predicted: int>")
