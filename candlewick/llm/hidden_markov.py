"""A hidden Markov language model trained and applied across a corpus.

Frequent words are symbols of their own.  Every other word belongs to a symbol
shared by words with the same ending, and its probability within that symbol
comes from its count.  Baum-Welch statistics are summed over all partitions;
the scaled forward recursion gives the exact probability of each text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import byte_texts, stored

END = b"\n"  # no word holds a line break
SMOOTHING = 0.1
HELD_COUNTS = 200_000  # distinct words a task counts before it passes them on
BLOCK_TOKENS = 300_000  # tokens whose state probabilities are in memory at once


@dataclass
class Vocabulary:
    """Counts of the most frequent words, and the totals of every shared symbol."""

    counts: dict[bytes, tuple[int, int]]  # word -> (symbol, count)
    symbols: int
    endings: int
    tail_total: np.ndarray  # log10 of the smoothed total of each shared symbol
    tokens: int
    distinct: int

    def ending(self, word: bytes) -> int:
        return self.symbols + zlib.crc32(word[-3:]) % self.endings


def count_words(texts: DataFrame) -> DataFrame:
    """``(word binary, n)`` over column ``text``; each row also counts one ``END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in byte_texts(batch.column(0)):
                held.update(text.lower().split())
                held[END] += 1
                if len(held) > HELD_COUNTS:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` above the lowest count that at most ``most`` words reach.

    The cut comes from a histogram with a fixed number of steps, so no task and
    not the driver sorts the vocabulary.
    """
    step = F.floor(F.log2("n") * 64)
    room, lowest = most, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        lowest = r["step"]
    return counts.where(step >= lowest if lowest is not None else F.lit(False))


def read_vocabulary(counts: DataFrame, symbols: int, endings: int, lookup_words: int) -> Vocabulary:
    """Bounded tables for the tasks: at most ``lookup_words`` words and ``endings`` totals."""
    top = frequent_words(counts, lookup_words).toArrow()
    words = sorted(zip(top["word"].to_pylist(), top["n"].to_pylist()), key=lambda w: (-w[1], w[0]))
    known = {word: (i, n) for i, (word, n) in enumerate(words)}
    ending = F.pmod(F.crc32("right_bytes"), F.lit(endings)).alias("ending")
    # The last three bytes; a shorter word is its own ending.
    size = F.octet_length("word")
    last = F.expr("substring(word, greatest(octet_length(word) - 2, 1), 3)")
    rows = counts.withColumn("right_bytes", F.when(size > 3, last).otherwise(F.col("word"))).groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = np.zeros(endings), np.zeros(endings)
    for r in rows:
        total[r["ending"]], distinct[r["ending"]] = r["n"], r["v"]
    tokens, words = int(total.sum()), int(distinct.sum())
    for word, (rank, n) in known.items():
        if rank < symbols:
            at = zlib.crc32(word[-3:]) % endings
            total[at] -= n
            distinct[at] -= 1
    vocabulary = Vocabulary({}, symbols, endings, np.log10(total + SMOOTHING * (distinct + 1)), tokens, words)
    vocabulary.counts = {w: (i if i < symbols else vocabulary.ending(w), n) for w, (i, n) in known.items()}
    return vocabulary


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as symbol numbers, with what is known of their counts and the words still to look up.

    ``log_counts`` sums log10 of the smoothed counts of looked-up tokens and
    ``log_totals`` what shared symbols divide by; ``tail`` lists the other words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vars(vocabulary))
    names = ["doc_id", "held_out", "symbols", "n_tokens", "n_known", "log_counts", "log_own", "log_totals", "tail"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = Vocabulary(**shared.value)
        rank = {word: i for i, word in enumerate(v.counts)}.get
        # The last entry stands for words that aren't in the table.
        symbol, count = np.array([*v.counts.values(), (0, 0)], np.int64).T
        log_count = np.log10(count + SMOOTHING)
        for batch in batches:
            out: list[list] = [[] for _ in names[2:]]
            for text in byte_texts(batch.column(2)):
                words = text.lower().split()
                words.append(END)
                found = np.fromiter(map(rank, words, repeat(-1)), np.int64, len(words))
                ids, missing = symbol[found], np.nonzero(found < 0)[0]
                tail = [words[i] for i in missing.tolist()]
                ids[missing] = list(map(v.ending, tail))
                logs = log_count[found]
                logs[missing] = 0
                shares = ids >= v.symbols
                for column, value in zip(out, (ids.astype(np.uint16).tobytes(), len(words), len(words) - len(tail), logs.sum(), logs[~shares].sum(), v.tail_total[ids[shares] - v.symbols].sum(), tail)):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(x, k) for x, k in zip(out, kinds))], names=names)

    schema = "doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, log_counts double, log_own double, log_totals double, tail array<binary>"
    return texts.select("doc_id", "held_out", "text").mapInArrow(run, schema)


@dataclass
class Model:
    start: np.ndarray  # state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # symbol, state


def first_model(states: int, symbols: int, seed: int = 11) -> Model:
    """Slowly changing states that differ by chance; training gives them their meaning."""
    rng = np.random.default_rng(seed)
    emit = rng.gamma(2.0, size=(symbols, states))
    move = np.full((states, states), 0.02 / max(1, states - 1))
    np.fill_diagonal(move, 0.98 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _columns(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts from the longest on, laid out so that all tokens at one place in their text are neighbours."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than each place
    edges = np.concatenate(([0], np.cumsum(active)))
    flat = np.empty(edges[-1], np.int64)
    for row, i in enumerate(order):
        flat[edges[: len(texts[i])] + row] = texts[i]
    return order, flat, edges


def forward(model: Model, alpha: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Turn emissions of each token (states first) into scaled forward probabilities, and return the scales."""
    scale = np.empty(alpha.shape[1], alpha.dtype)
    back = np.ascontiguousarray(model.move.T)
    for t, (lo, hi) in enumerate(zip(edges, edges[1:])):
        now = alpha[:, lo:hi]
        now *= back @ alpha[:, edges[t - 1] : edges[t - 1] + hi - lo] if t else model.start[:, None]
        np.add.reduce(now, axis=0, out=scale[lo:hi])
        now /= scale[lo:hi]
    return scale


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch statistics of some texts: starts, moves, and emissions by symbol."""
    _, flat, edges = _columns(texts)
    emit = np.ascontiguousarray(model.emit[flat].T)
    alpha = emit.copy()
    scale = forward(model, alpha, edges)
    moves = np.zeros(model.move.shape)
    later = np.ones((len(model.start), 0), emit.dtype)
    for t in range(len(edges) - 2, -1, -1):
        lo, hi = edges[t], edges[t + 1]
        beta = np.ones((len(model.start), hi - lo), emit.dtype)
        n = later.shape[1]
        if n:
            moves += alpha[:, lo : lo + n] @ later.T
            beta[:, :n] = model.move @ later
        alpha[:, lo:hi] *= beta
        beta *= emit[:, lo:hi]
        beta /= scale[lo:hi]
        later = beta
    emitted = np.stack([np.bincount(flat, a, len(model.emit)) for a in alpha], axis=1)
    return alpha[:, : edges[1]].sum(axis=1), moves * model.move, emitted


def _blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_TOKENS) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and symbol arrays in blocks of at most ``most`` tokens; a longer text is a block by itself."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = np.frombuffer(raw.as_py(), np.uint16)
            if texts and size + len(text) > most:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


def train_round(encoded: DataFrame, model: Model) -> Model:
    """One Baum-Welch step over all rows of ``encoded``.

    Tasks work in single precision, which counts over scaled probabilities bear
    well, and add up in double precision.
    """
    states, symbols = len(model.start), len(model.emit)
    shared = encoded.sparkSession.sparkContext.broadcast({k: v.astype(np.float32) for k, v in vars(model).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = Model(**shared.value), np.zeros((1 + states + symbols, states))
        for _, texts in _blocks(batches, 2 * BLOCK_TOKENS):  # at half the bytes each
            start, moves, emitted = expected_counts(now, texts)
            total[0] += start
            total[1 : states + 1] += moves
            total[states + 1 :] += emitted
        row = np.nonzero(total.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), *(pa.array(total[row, k]) for k in range(states))], names=["row", *(f"s{k}" for k in range(states))])

    schema = "row long, " + ", ".join(f"s{k} double" for k in range(states))
    sums = encoded.select("row_id", "symbols").mapInArrow(run, schema).groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)])
    total = np.zeros((1 + states + symbols, states))
    for r in sums.collect():
        total[r["row"]] = r[1:]
    start, moves, emitted = total[0] + SMOOTHING, total[1 : states + 1] + SMOOTHING, total[states + 1 :]
    # What a state rarely emits leans on the overall share of the symbol.
    share = (emitted.sum(axis=1) + SMOOTHING) / (emitted.sum() + SMOOTHING * symbols)
    emitted = emitted + 50 * share[:, None]
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def text_scores(encoded: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, log_symbols)``: log10 probability of each symbol sequence."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = Model(**shared.value)
        for ids, texts in _blocks(batches):
            order, flat, edges = _columns(texts)
            scale = forward(now, np.ascontiguousarray(now.emit[flat].T), edges)
            rows = np.arange(len(flat)) - np.repeat(edges[:-1], np.diff(edges))
            logs = np.empty(len(texts))
            logs[order] = np.bincount(rows, np.log10(scale), len(texts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(logs)], names=["row_id", "log_symbols"])

    return encoded.select("row_id", "symbols").mapInArrow(run, "row_id long, log_symbols double")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    symbols: int = 16_384,
    endings: int = 1_024,
    lookup_words: int = 200_000,
    rounds: int = 8,
) -> DataFrame:
    """Score every text of ``docs`` under a model learnt from the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score``
    (smoothed single-word counts) and ``score`` (hidden Markov model), both
    log10 probabilities of the whole text with its end.  Null and empty texts
    are the end alone; a null ``held_out`` counts as held out.

    Each of the ``rounds`` of training reads all rows that aren't held out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("string"))
    counts = stored(count_words(texts.where("NOT held_out")), "word-counts")
    vocabulary = read_vocabulary(counts, symbols, endings, lookup_words)
    # Texts of like length are neighbours, so a block takes few steps for its tokens.
    rows = encode(texts, vocabulary).withColumn("row_id", F.monotonically_increasing_id())
    encoded = stored(rows.sortWithinPartitions(F.octet_length("symbols")), "encoded")
    training = encoded.where("NOT held_out")
    model = first_model(states, symbols + endings)
    for _ in range(rounds):
        model = train_round(training, model)

    tail = encoded.select("row_id", F.explode("tail").alias("word")).groupBy("row_id", "word").count()
    rare = (
        tail.join(counts, "word", "left").groupBy("row_id")
        .agg(F.sum(F.col("count") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rare"), F.sum(F.when(F.col("n") > 0, F.col("count")).otherwise(0)).alias("rare_known"))
    )
    total = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return (
        encoded.drop("tail", "symbols").join(text_scores(encoded, model), "row_id").join(rare, "row_id", "left")
        .select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + log_rare - F.col("n_tokens") * total).alias("base_score"),
            (F.col("log_symbols") + F.col("log_counts") - F.col("log_own") + log_rare - F.col("log_totals")).alias("score"),
        )
    )
