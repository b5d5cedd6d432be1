"""A hidden Markov language model over words.

A text is a sequence of words and an end mark. Latent states emit words, and
every word of the training texts has its own probability in each state. These
don't fit on one machine, so they are kept by block of texts, for the words of
that block. Training is the Baum-Welch algorithm over whole texts: each round,
every block counts how often its words are expected in each state. The counts of
words that several blocks have are summed and sent back; those of other words
stay with their block. Words that training lacks get what words seen once
suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import slices
from marketframe.llm.quality import held_out
from marketframe.session import fresh_work_path

STATES = 8
LONG = 1_000_000  # words that are trained on together; only longer texts are cut
END = 0  # in place of a word's hash
SUMS, OWN = -2, -1  # in place of a part: a block's sums, and its words that no other block has
COUNTS = "part int, block long, places binary, states binary, sums array<double>"


def _planes(tokens: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: high bytes are mostly zero, so this compresses well."""
    return tokens.view("u1").reshape(-1, 4).T.tobytes()


def _blocks(docs: DataFrame, together: int = 2_000_000) -> DataFrame:
    """Texts as positions in the block's own words, which are sorted by hash, about ``together`` words to a block."""

    def run(batches):
        words: dict[bytes, int] = {}
        rows, size = [], 0

        def block():
            tokens = np.concatenate([t for *_, t in rows])
            trained = np.repeat([not h for _, h, _ in rows], [len(t) for *_, t in rows])
            hashes = np.array([END, *(xxhash.xxh3_64_intdigest(w) for w in words if w)], "u8")
            order = np.argsort(hashes, kind="stable")  # the end mark stays first
            place = np.empty(len(order), "u4")
            place[order] = np.arange(len(order))
            tokens = place[tokens]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                ([r[0] for r in rows], pa.list_(pa.int64())), ([r[1] for r in rows], pa.list_(pa.bool_())), ([len(r[2]) for r in rows], pa.list_(pa.int32())),
                (_planes(tokens), pa.binary()), (hashes[order].tobytes(), pa.binary()), (np.bincount(tokens[trained], minlength=len(words)).tobytes(), pa.binary()), (len(words), pa.int64()))],
                names=["doc_ids", "held_out", "lengths", "tokens", "words", "uses", "size"])

        words[b""] = 0  # the end mark; no word is empty
        for batch in slices(batches, "text"):
            for doc_id, held, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "held_out", "text")), strict=True):
                split = (text or "").encode().lower().split()  # ASCII letters and ASCII white space only
                for word in split:
                    if word not in words:
                        words[word] = len(words)
                rows.append((doc_id, held, np.array([*map(words.__getitem__, split), 0], "u4")))
                size += len(split) + 1
                if size >= together:
                    yield block()
                    words, rows, size = {b"": 0}, [], 0
        if rows:
            yield block()

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_ids array<long>, held_out array<boolean>, lengths array<int>, tokens binary, words binary, uses binary, size long")


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of each next state, and of each symbol (by symbol, then state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected uses of each probability in whole sequences, and the natural logarithm of their probability.

        Sequences lie side by side, the longest first, so that a step of the
        recursions takes the next symbol of all that have one.
        """
        texts = sorted(texts, key=len, reverse=True)
        lengths = np.array([len(t) for t in texts])
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences longer than t
        firsts = np.cumsum(active) - active
        symbols = np.empty(lengths.sum(), "i8")
        for i, text in enumerate(texts):
            symbols[firsts[: len(text)] + i] = text
        steps = [slice(a, a + m) for a, m in zip(firsts.tolist(), active.tolist(), strict=True)]

        move, back = self.move.astype("f4"), np.ascontiguousarray(self.move.T, "f4")
        emitted = np.ascontiguousarray(self.emit.astype("f4").take(symbols, axis=0).T)
        forward, scale = np.empty_like(emitted), np.empty(len(symbols), "f4")
        state = np.repeat(self.start.astype("f4")[:, None], len(texts), axis=1)
        for step, m in zip(steps, active.tolist(), strict=True):
            state = (back @ state[:, :m] if step.start else state) * emitted[:, step]
            state /= state.sum(axis=0, out=scale[step])
            forward[:, step] = state

        emitted /= scale
        later, moves = np.ones((len(self.start), len(texts)), "f4"), np.zeros(self.move.shape)
        for t in range(len(steps) - 1, 0, -1):
            m = int(active[t])
            ahead = emitted[:, steps[t]] * later[:, :m]
            moves += forward[:, steps[t - 1]][:, :m] @ ahead.T
            forward[:, steps[t]] *= later[:, :m]
            later[:, :m] = move @ ahead
        forward[:, steps[0]] *= later
        uses = np.stack([np.bincount(symbols, x, len(self.emit)) for x in forward], axis=1)
        return forward[:, steps[0]].sum(axis=1, dtype="f8"), moves * self.move, uses, float(np.log(scale).sum(dtype="f8"))

    def log_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the probability of each whole sequence, by the scaled forward recursion."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[i]) for i in order])
        flat, firsts = np.concatenate([sequences[i] for i in order]), np.cumsum(lengths) - lengths
        total, state, back = np.zeros(len(order)), None, np.ascontiguousarray(self.move.T)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        for t, m in enumerate(active):
            state = (back @ state[:, :m] if t else self.start[:, None]) * self.emit.take(flat[firsts[:m] + t], axis=0).T
            size = state.sum(axis=0)
            total[:m] += np.log(size)
            state /= size
        out = np.empty(len(order))
        out[order] = total
        return out


def _together(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts of similar length, about ``LONG`` words at a time, so that memory is bounded."""
    spans = [t[i : i + LONG] for t in texts for i in range(0, len(t), LONG)]
    group, size = [], 0
    for span in sorted(spans, key=len, reverse=True):
        if group and size + len(span) > LONG:
            yield group
            group, size = [], 0
        group.append(span)
        size += len(span)
    if group:
        yield group


@dataclass
class Sums:
    """What a round counts over all texts, other than by word."""

    start: np.ndarray  # first states
    moves: np.ndarray  # by state and next state
    states: np.ndarray  # words by state
    steady: np.ndarray  # the same, each word weighted by c / (c + 1) for its c uses
    once: np.ndarray  # words seen once by state
    more: np.ndarray  # sum of the weights over all distinct words, number of distinct words, number of words, log-likelihood

    def model(self, uses: np.ndarray, states: np.ndarray) -> HiddenMarkovModel:
        """The model for some words, given their uses in all and by state.

        Each word is drawn towards the shares of the states by one use. A word
        without a use gets its part of what words seen once suggest for all new
        words, of which there are taken to be as many as words seen once.
        """
        share = (self.states + 1) / (self.states + 1).sum()
        emit = (uses / (uses + 1))[:, None] * (states + share) / (self.steady + share * self.more[0] + 1e-9)
        unknown = (self.once + 1) / (self.states + self.once + 1)
        emit = np.where(uses[:, None] > 0, emit * (1 - unknown), unknown / max(self.once.sum(), 1))
        return HiddenMarkovModel((self.start + 1) / (self.start + 1).sum(), (self.moves + 1) / (self.moves + 1).sum(axis=1, keepdims=True), emit)


def _vocabulary(blocks: DataFrame, parts: int) -> DataFrame:
    """The blocks with what all of them together tell about their words.

    ``total`` counts a word's uses. ``places`` numbers the words of several
    blocks within each of ``parts`` ranges of hashes, and is -1 for others.
    ``cuts`` tells where the ranges start among the block's words.
    """
    limits = np.array([2**64 * i // parts for i in range(1, parts)], "u8")
    found = "part int, block long, total binary, places binary"

    def ranges(batches):
        for batch in batches:
            for block, words, uses in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "uses")), strict=True):
                words, uses = np.frombuffer(words, "u8"), np.frombuffer(uses, "i8")
                cuts = [0, *np.searchsorted(words, limits), len(words)]
                yield pa.RecordBatch.from_pylist([
                    {"part": i, "block": block, "total": uses[a:b].tobytes(), "places": words[a:b].tobytes()}
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b], _arrow(found))

    def number(table: pa.Table) -> pa.Table:
        words, uses = _joined(table["places"], "u8"), _joined(table["total"], "i8")
        _, at, blocks_with = np.unique(words, return_inverse=True, return_counts=True)
        total, several = np.bincount(at, uses).astype("i8"), blocks_with > 1
        places = np.where(several, np.cumsum(several) - 1, -1).astype("i4")
        ends = np.cumsum([len(x) // 8 for x in table["places"].to_pylist()])[:-1]
        cut = [pa.array([x.tobytes() for x in np.split(y[at], ends)], pa.binary()) for y in (total, places)]
        return pa.table([table["part"], table["block"], *cut], names=["part", "block", "total", "places"])

    def attach(block: pa.Table, facts: pa.Table) -> pa.Table:
        facts, sizes = facts.sort_by("part"), np.zeros(parts, "i8")
        sizes[facts["part"].to_numpy()] = [len(x) // 4 for x in facts["places"].to_pylist()]
        for name, kind, value in (("total", pa.binary(), _joined(facts["total"], "i8").tobytes()), ("places", pa.binary(), _joined(facts["places"], "i4").tobytes()),
                                  ("cuts", pa.list_(pa.int32()), np.cumsum(sizes)[:-1].tolist())):
            block = block.append_column(name, pa.array([value], kind))
        return block

    facts = blocks.select("block", "words", "uses").mapInArrow(ranges, found).groupBy("part").applyInArrow(number, found)
    kept = blocks.drop("words", "size")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    return kept.groupBy("block").cogroup(facts.groupBy("block")).applyInArrow(attach, f"{schema}, total binary, places binary, cuts array<int>")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _roots(states: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Counts by state in two bytes each: square roots of their shares of a word's uses, which keep small shares."""
    return np.sqrt(states / np.maximum(total, 1)[:, None]).astype("f2")


@dataclass
class Words:
    """What a block knows of its words."""

    uses: np.ndarray
    total: np.ndarray
    places: np.ndarray
    cuts: list[int]

    @staticmethod
    def of(row: dict) -> Words:
        uses, total, places = (np.frombuffer(row[c], t) for c, t in (("uses", "i8"), ("total", "i8"), ("places", "i4")))
        return Words(uses, total, places, row["cuts"])

    def counted(self, block: int, start: np.ndarray, moves: np.ndarray, states: np.ndarray, likelihood: float = 0.0) -> pa.Table:
        """The block's counts: its sums, its own words, and shared words by range of hashes."""
        total, some = self.total, self.total > 0
        more = [(self.uses[some] / (total[some] + 1)).sum(), (self.uses[some] / total[some]).sum(), self.uses.sum(), likelihood]
        sums = np.concatenate([start, moves.ravel(), states.sum(axis=0), total / (total + 1) @ states, states[total == 1].sum(axis=0), more])
        roots, shared = _roots(states, total), self.places >= 0
        rows = [(SUMS, block, None, None, sums), (OWN, block, None, roots[~shared].tobytes(), None)]
        for part, (a, b) in enumerate(zip([0, *self.cuts], [*self.cuts, len(total)], strict=True)):
            if (some := shared[a:b]).any():
                rows.append((part, block, self.places[a:b][some].tobytes(), roots[a:b][some].tobytes(), None))
        schema = _arrow(COUNTS)
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def model(self, sums: Sums, counts: pa.Table) -> HiddenMarkovModel:
        """The model for the block's words, from the counts that ``_shared`` gives."""
        roots, shared = np.zeros((len(self.total), STATES), "f4"), self.places >= 0
        counts = counts.sort_by("part")  # own words, then shared ones in the order of their hashes
        states = _joined(counts["states"], "f2").reshape(-1, STATES)
        own = len(shared) - shared.sum()
        roots[~shared], roots[shared] = states[:own], states[own:]
        return sums.model(self.total, roots**2 * self.total[:, None])


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()])


def _shared(counts: DataFrame) -> DataFrame:
    """The counts of each block's words, summed over all blocks where several have the word."""

    def run(table: pa.Table) -> pa.Table:
        places, shares = _joined(table["places"], "i4"), _joined(table["states"], "f2").reshape(-1, STATES).astype("f4") ** 2
        summed = np.sqrt(np.stack([np.bincount(places, x) for x in shares.T], axis=1)).astype("f2")
        states = pa.array([summed[np.frombuffer(x, "i4")].tobytes() for x in table["places"].to_pylist()], pa.binary())
        return pa.table([table["part"], table["block"], states], names=["part", "block", "states"])

    several = counts.where("part >= 0").select("part", "block", "places", "states").groupBy("part").applyInArrow(run, "part int, block long, states binary")
    return several.union(counts.where(f"part = {OWN}").select("part", "block", "states"))


def _sums(counts: DataFrame) -> Sums:
    n = STATES
    total = np.zeros(n * n + 4 * n + 4)
    for place, value in counts.where(f"part = {SUMS}").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():  # one row for each sum
        total[place] = value
    start, moves, *others = np.split(total, np.cumsum([n, n * n, n, n, n]))
    return Sums(start, moves.reshape(n, n), *others)


def _texts(block: pa.Table) -> list[np.ndarray]:
    tokens = np.ascontiguousarray(np.frombuffer(block["tokens"][0].as_py(), "u1").reshape(4, -1).T).view("u4").ravel()
    return np.split(tokens, np.cumsum(block["lengths"][0].values.to_numpy())[:-1])


def _first_counts(blocks: DataFrame) -> DataFrame:
    """The uses of each word dealt to the states at random, the same way in every block."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                known = Words.of(row)
                part = np.repeat(np.arange(len(known.cuts) + 1, dtype="u8"), np.diff([0, *known.cuts, len(known.total)]))
                words = np.where(known.places < 0, np.arange(len(part)), known.places).astype("u8") + (part << np.uint64(32))
                words = (words + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25)
                words ^= words >> np.uint64(32)
                mixed = (words[:, None] ^ np.arange(1, STATES + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
                mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
                deal = -np.log(((mixed >> np.uint64(11)) + 1.0) / 2**53)
                states = known.uses[:, None] * deal / deal.sum(axis=1, keepdims=True)
                moves = 1000 * (0.03 / STATES + 0.97 * np.eye(STATES))  # a topic lasts, so states part sooner
                yield from known.counted(row["block"], np.ones(STATES), moves, states).to_batches()

    return blocks.select("block", "uses", "total", "places", "cuts").mapInArrow(run, COUNTS)


def _next_counts(blocks: DataFrame, counts: DataFrame, sums: Sums) -> DataFrame:
    """One round of training over all texts that are not held out."""

    def run(block: pa.Table, shared: pa.Table) -> pa.Table:
        known = Words.of(block.select(["uses", "total", "places", "cuts"]).to_pylist()[0])
        model = known.model(sums, shared)
        start, moves, states, likelihood = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(known.total), STATES)), 0.0
        for texts in _together([t for t, held in zip(_texts(block), block["held_out"][0].as_py(), strict=True) if not held]):
            *found, part = model.expected_counts(texts)
            likelihood += part
            for whole, some in zip((start, moves, states), found, strict=True):
                whole += some
        return known.counted(block["block"][0].as_py(), start, moves, states, likelihood)

    columns = ("block", "held_out", "lengths", "tokens", "uses", "total", "places", "cuts")
    return blocks.select(*columns).groupBy("block").cogroup(_shared(counts).groupBy("block")).applyInArrow(run, COUNTS)


def _written(table: DataFrame, name: str, buckets: int = 0) -> tuple[DataFrame, str]:
    """The table in a new folder, and its path. Shuffled files go at once, or those of all rounds would add up.

    With ``buckets``, rows are dealt to files by ``block``, so that grouping by it needs no shuffle.
    """
    spark, clean = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, setting = fresh_work_path(spark, name), spark.conf.get(clean, "false")
    spark.conf.set(clean, "true")
    try:
        if buckets:
            name = f"{name}_{path[-12:]}".replace("-", "_")
            table.write.bucketBy(buckets, "block").option("path", path).saveAsTable(name)
            saved = spark.table(name)
            spark.sql(f"drop table {name}")  # the files stay
            return saved, path
        table.write.parquet(path)
    finally:
        spark.conf.set(clean, setting)
    return spark.read.schema(table.schema).parquet(path), path


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that is no longer read, from a folder that ``_written`` made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def score_texts(docs: DataFrame, rounds: int = 27, least_gain: float = 0.03) -> DataFrame:
    """Train on the documents that are not ``held_out`` and give every document's log10 probability as ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Returned too are
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10 of the
    smoothed word frequencies). A null or empty text is an end mark alone.
    Training ends after ``rounds``, or once a round raises the log-likelihood by
    less than ``least_gain`` a word and by less than the round before.
    """
    spark = docs.sparkSession
    cut, cut_path = _written(_blocks(docs).withColumn("block", F.monotonically_increasing_id()), "word-blocks")  # written, so the ids stay
    size, n_blocks = cut.agg(F.sum("size"), F.count("*")).first()
    parts = 1 + (size or 0) // 500_000
    blocks, _ = _written(_vocabulary(cut, parts), "word-blocks", buckets=min(2 * n_blocks + 1, 100_000))  # Spark's limit
    _remove(spark, cut_path)
    counts, path = _written(_first_counts(blocks), "word-counts")
    sums, gains = _sums(counts), [np.inf]
    for i in range(rounds):
        before, likelihood = path, sums.more[3]
        counts, path = _written(_next_counts(blocks, counts, sums), "word-counts")
        _remove(spark, before)
        sums = _sums(counts)
        if i:  # the first counts have no likelihood
            gains.append((sums.more[3] - likelihood) / max(sums.more[2], 1))
            if gains[-1] < min(least_gain, gains[-2]):
                break
    distinct, n = round(sums.more[1]), round(sums.more[2])

    def run(block: pa.Table, shared: pa.Table) -> pa.Table:
        known, texts = Words.of(block.select(["uses", "total", "places", "cuts"]).to_pylist()[0]), _texts(block)
        found = known.model(sums, shared).log_likelihood(texts)
        base = np.log10((known.total + 1) / (n + distinct + 1))
        return pa.table({
            "doc_id": block["doc_ids"][0].values, "held_out": block["held_out"][0].values, "n_tokens": pa.array([len(t) for t in texts], pa.int64()),
            "n_known": pa.array([int((known.total[t] > 0).sum()) for t in texts], pa.int64()), "train_tokens": pa.array([n] * len(texts), pa.int64()),
            "base_score": pa.array([base[t].sum() for t in texts], pa.float64()), "score": found / np.log(10)})

    columns = ("block", "doc_ids", "held_out", "lengths", "tokens", "uses", "total", "places", "cuts")
    return blocks.select(*columns).groupBy("block").cogroup(_shared(counts).groupBy("block")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.selectExpr("doc_id", "text", f"{held_out(7, 2)} held_out"))
