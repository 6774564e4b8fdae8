"""Scoring texts with context-tree weighting over bytes.

Each byte is eight binary decisions, and every decision has a context tree of
its own over the bytes before it.  A node estimates the next bit from its
counts (Krichevsky-Trofimov), and its weight against the nodes below it is how
much better its estimate, or theirs, explained the training text.  So the
probability of a bit mixes the estimates of all depths from 0 to ``DEPTH``.

All statistics come from the whole corpus and grow with it:

1. Documents are dealt to blocks of bounded size.  Each block counts its
   distinct contexts and words and sends them, cut by context, to shards.
2. A shard holds complete subtrees below three context bytes.  The levels above
   them have at most 65,536 contexts however large the corpus is, so they are
   summed up and weighted once for all.
3. Each shard prices every context with its next byte, and returns to each
   block the prices of just those that occur in it.
4. Blocks add up the prices along their texts.

No task needs the whole model, and texts move twice however large it is.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.tokens import in_slices
from pricescope.operators.lineage import materialize

DEPTH = 5
# Context bytes of the deepest nodes that all shards share.
SHARED = 2
# Text bytes per block, on average.
BLOCK_BYTES = 24_000_000
END = b"\n"

STATISTICS = ("block int, shard int, contexts array<long>, context_counts array<long>, "
              "words array<binary>, word_counts array<long>")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of the statistics."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, where each begins, the total last).

    A text is its lower-cased words, each with a space behind it, and an end
    mark; ``DEPTH`` end marks stand before it as its first context.
    """
    pad = END * DEPTH
    parts = []
    for text in texts.to_pylist():
        words = (text or "").encode().lower().split()
        parts.append(pad + b" ".join(words) + (b" " if words else b"") + END)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return np.frombuffer(b"".join(parts), np.uint8), starts


def context_keys(stream: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` bytes before it, and where each text begins.

    The nearest context byte is the highest in the key and the byte itself the
    lowest, so sorted keys list the trees from their roots.
    """
    keys = stream.astype(np.int64)
    for distance in range(1, DEPTH + 1):
        keys[distance:] |= stream[:-distance].astype(np.int64) << 8 * (DEPTH + 1 - distance)
    own = np.ones(len(stream), bool)
    own[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return keys[own], starts - DEPTH * np.arange(len(starts))


def text_words(stream: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words and end marks, and where each text's begin.  The stream's
    padding is left out."""
    own = np.ones(len(stream), bool)
    own[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    text = np.ascontiguousarray(stream[own])
    edges = np.concatenate([[0], np.flatnonzero((text == 32) | (text == END[0])) + 1])
    words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [
        None, pa.py_buffer(edges), pa.py_buffer(text)])
    return words, np.searchsorted(edges, starts - DEPTH * np.arange(len(starts)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their counts, and each input's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)), place


def _dealt(shard: np.ndarray, shards: int) -> tuple[np.ndarray, pa.Array]:
    """(order that lists entries by shard, where each shard's begin)."""
    sizes = np.bincount(shard, minlength=shards)
    return np.argsort(shard, kind="stable"), pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))


def count_block(table: pa.Table, shards: int) -> pa.Table:
    """Statistics of one block, one row per shard; words have counts of zero
    where only held-out texts have them, and so have contexts."""
    contexts, words = [], []
    for at, texts in in_slices(table.column("text").combine_chunks()):
        weight = (~table.column("held_out").slice(at, len(texts)).to_numpy()).astype(np.float64)
        stream, starts = text_stream(texts)
        keys, first = context_keys(stream, starts)
        contexts.append(_summed(keys, np.repeat(weight, np.diff(first)))[:2])
        found, first = text_words(stream, starts)
        coded = found.dictionary_encode()
        words.append(pa.table({"word": coded.dictionary.cast(pa.binary()), "n": np.bincount(
            coded.indices.to_numpy(), np.repeat(weight, np.diff(first)), len(coded.dictionary))}))
    keys, counts, _ = _summed(*(np.concatenate(x) for x in zip(*contexts)))
    # A subtree below three context bytes stays together.
    subtree = (keys >> 8 * (DEPTH - SHARED)).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    place, by_shard = _dealt((subtree >> np.uint64(33)).astype(np.int64) % shards, shards)
    totals = pa.concat_tables(words).group_by("word").aggregate([("n", "sum")]).combine_chunks()
    values = totals.column("word").combine_chunks()
    word_place, words_by_shard = _dealt(np.fromiter(
        (zlib.crc32(w) % shards for w in values.to_pylist()), np.int64, len(values)), shards)
    word_counts = totals.column("n_sum").to_numpy().astype(np.int64)
    return pa.table({
        "block": pa.array(np.full(shards, table.column("block")[0].as_py(), np.int32)),
        "shard": pa.array(np.arange(shards, dtype=np.int32)),
        "contexts": pa.ListArray.from_arrays(by_shard, pa.array(keys[place])),
        "context_counts": pa.ListArray.from_arrays(by_shard, pa.array(counts[place].astype(np.int64))),
        "words": pa.ListArray.from_arrays(words_by_shard, values.take(pa.array(word_place))),
        "word_counts": pa.ListArray.from_arrays(words_by_shard, pa.array(word_counts[word_place]))})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, product = x + 8, np.ones_like(x)
    for i in range(8):
        product = product * (x + i)
    return ((shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi)
            + 1 / (12 * shifted) - 1 / (360 * shifted ** 3) - np.log(product))


def log_block_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all of a node's bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weighted(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Log of the even mixture of a node's estimate and its children's."""
    return np.logaddexp(own, below) - np.log(2)


def _share(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against its children's."""
    return 0.5 + 0.5 * np.tanh((own - below) / 2)


@dataclass
class Nodes:
    """One decision's nodes at one depth."""
    start: np.ndarray  # first key of each node
    of_key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray  # log block estimate
    below: np.ndarray  # sum of the children's weighted log probabilities

    def weighted(self, leaves: bool) -> np.ndarray:
        return self.own if leaves else _weighted(self.own, self.below)


def subtrees(keys: np.ndarray, counts: np.ndarray
             ) -> tuple[list[list[Nodes]], list[np.ndarray], list[np.ndarray]]:
    """Nodes by depth (``DEPTH`` down to the first below the shared ones) and
    decision, each depth's place of every key of the depth below it, and by
    decision the shared node above each of the uppermost nodes."""
    levels, places = [], []
    for depth in range(DEPTH, SHARED, -1):
        nodes = []
        for bit in range(8):
            prefix = keys >> 8 - bit
            start = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
            of_key = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(keys))))
            ones = np.add.reduceat(counts * (keys >> 7 - bit & 1), start)
            zeros = np.add.reduceat(counts, start) - ones
            below = np.zeros(len(start))
            if levels:
                child = levels[-1][bit]
                below = np.bincount(of_key[places[-1][child.start]],
                                    child.weighted(len(levels) == 1), len(start))
            nodes.append(Nodes(start, of_key, zeros, ones, log_block_estimate(zeros, ones), below))
        levels.append(nodes)
        if depth > SHARED + 1:
            keys, counts, place = _summed(keys >> 16 << 8 | keys & 255, counts)
            places.append(place)
    above = []
    for bit, nodes in enumerate(levels[-1]):
        first = keys[nodes.start]
        above.append(first >> 16 << 8 | 1 << bit | (first & 255) >> 8 - bit)
    return levels, places, above


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _summed(table.column("contexts").combine_chunks().flatten().to_numpy(),
                   table.column("context_counts").combine_chunks().flatten().to_numpy().astype(np.float64))


def _merged_words(table: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = table.column("words").combine_chunks().flatten().dictionary_encode()
    counts = table.column("word_counts").combine_chunks().flatten().to_numpy()
    return words, np.bincount(words.indices.to_numpy(), counts, len(words.dictionary))


def shared_nodes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(node, zeros, ones, weight of the nodes below) of the deepest shared nodes.

    A node's number is its context, nearest byte first, and the decision."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros(0)
    levels, _, above = subtrees(keys, counts)
    node, place = np.unique(np.concatenate(above), return_inverse=True)
    return node, *(np.bincount(place, np.concatenate(x), len(node)) for x in zip(*(
        (n.zeros, n.ones, n.weighted(DEPTH == SHARED + 1)) for n in levels[-1])))


def summarize_shard(table: pa.Table) -> pa.Table:
    """What the shared levels need.  Row -1 has the training words and distinct words."""
    node, zeros, ones, below = shared_nodes(*_merged(table)[:2])
    _, word_counts = _merged_words(table)
    return pa.table({"node": np.append(node, -1).astype(np.int32),
                     "zeros": np.append(zeros, word_counts.sum()),
                     "ones": np.append(ones, (word_counts > 0).sum()),
                     "below": np.append(below, 0.0)})


def upper_levels(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The deepest shared nodes in order, and for each: probability of a one from
    all shared depths, the weight left for deeper nodes, and the estimate to fall
    back on."""
    order = np.argsort(node)
    node, zeros, ones, below = (x[order] for x in (node, zeros, ones, below))
    first, levels = node, []
    for depth in range(SHARED, -1, -1):
        own = log_block_estimate(zeros, ones)
        parent, place = np.unique(node >> 16 << 8 | node & 255, return_inverse=True)
        levels.append((zeros, ones, _share(own, below), place))
        if depth:
            zeros, ones, below = (np.bincount(place, x, len(parent))
                                  for x in (zeros, ones, _weighted(own, below)))
            node = parent
    one, left, last = np.zeros(len(node)), np.ones(len(node)), np.full(len(node), 0.5)
    for depth, (zeros, ones, share, place) in enumerate(reversed(levels)):
        if depth:
            one, left, last = one[place], left[place], last[place]
        seen, own = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
        one = one + np.where(seen, left * share * own, 0)
        left, last = np.where(seen, left * (1 - share), left), np.where(seen, own, last)
    return first, np.stack([one, left, last])


def price_contexts(keys: np.ndarray, counts: np.ndarray,
                   upper: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of each key's byte in its context.

    Contexts that training texts don't have leave their weight to the deepest
    one that they do.
    """
    price = np.zeros(len(keys))
    if not len(keys):
        return price
    levels, places, above = subtrees(keys, counts)
    shared, mixed = upper
    byte = keys & 255
    for bit in range(8):
        from_above = mixed[:, np.searchsorted(shared, above[bit])]
        for level in range(len(levels) - 1, -1, -1):
            place = np.arange(len(keys))
            for step in places[:level]:
                place = step[place]
            nodes = levels[level][bit]
            node = nodes.of_key[place]
            if level == len(levels) - 1:
                one, left, last = from_above[:, node]
            seen = (nodes.zeros + nodes.ones)[node] > 0
            own = ((nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1))[node]
            share = _share(nodes.own, nodes.below)[node] if level else 1.0
            one = one + np.where(seen, left * share * own, 0)
            left = np.where(seen, left * (1 - share), left)
            last = np.where(seen, own, last)
        one = one + left * last
        price += np.log10(np.where(byte >> 7 - bit & 1, one, 1 - one))
    return price


def price_shard(table: pa.Table, upper: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """To each block, the prices of its contexts and the counts of its words."""
    keys, counts, place = _merged(table)
    words, word_counts = _merged_words(table)
    return pa.table({
        "block": table.column("block"), "contexts": table.column("contexts"),
        "prices": pa.ListArray.from_arrays(table.column("contexts").combine_chunks().offsets,
                                           pa.array(
                                               price_contexts(keys, counts, upper)[place].astype(np.float32))),
        "words": table.column("words"),
        "word_counts": pa.ListArray.from_arrays(
            table.column("words").combine_chunks().offsets,
            pa.array(word_counts[words.indices.to_numpy()].astype(np.int64)))})


class _Lookup:
    """Values by key: a table of slots, and a sorted list for what collides."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(8, int(len(keys)).bit_length() + 2))
        self.slot = np.zeros(1 << 64 - int(self.shift), np.int64)
        self.slot[self._slots(self.keys)] = np.arange(len(keys))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slot[self._slots(keys)]
        wrong = np.flatnonzero(self.keys[at] != keys)
        at[wrong] = np.searchsorted(self.keys, keys[wrong])
        return self.values[at]


def score_block(docs: pa.Table, model: pa.Table) -> pa.Table:
    """Sums of prices and word statistics along each text of a block."""
    flat = {c: model.column(c).combine_chunks().flatten() for c in model.column_names if c != "block"}
    price = _Lookup(flat["contexts"].to_numpy(), flat["prices"].to_numpy().astype(np.float64))
    vocabulary, counts = flat["words"].cast(pa.large_binary()), flat["word_counts"].to_numpy()
    out = []
    for at, texts in in_slices(docs.column("text").combine_chunks()):
        stream, starts = text_stream(texts)
        keys, first = context_keys(stream, starts)
        score = np.add.reduceat(price(keys), first[:-1])
        words, first = text_words(stream, starts)
        own = counts[pc.index_in(words, vocabulary).to_numpy()]
        part = docs.slice(at, len(texts))
        out.append(pa.table({
            "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
            "n_tokens": np.diff(first), "n_known": np.add.reduceat((own > 0).astype(np.int64), first[:-1]),
            "log_counts": np.add.reduceat(np.log10(own + 1.0), first[:-1]), "score": score,
            "n_bytes": np.diff(starts) - DEPTH}))
    return pa.concat_tables(out)


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of every text under the model of those not held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end mark), ``n_known`` (those that training texts have),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    frequencies), ``score`` (log10 probability under the context trees) and
    ``bits_per_byte``, the code length.  A-Z count as a-z, and null texts as
    empty ones.  An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    shards = max(8, blocks)
    # Rows without an id are dealt by their text.
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                        held_out(doc_id).alias("held_out"),
                        F.pmod(F.xxhash64(
                            doc_id, F.when(F.col(doc_id).isNull(), F.col(text))), F.lit(blocks)).cast("int").alias("block"))
    statistics = materialize(dealt.drop("doc_id").groupBy("block").applyInArrow(
        lambda t: count_block(t, shards), STATISTICS), "statistics", "zstd")
    summary = (statistics.groupBy("shard").applyInArrow(
        summarize_shard, "node int, zeros double, ones double, below double")
        .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below"))
        .toPandas().to_numpy().T)  # at most 65,536 contexts with 255 decisions each
    is_words = summary[0] == -1
    train_tokens, distinct = (int(x[is_words].sum()) for x in summary[1:3])
    upper = upper_levels(summary[0, ~is_words].astype(np.int64), *summary[1:, ~is_words])
    priced = statistics.groupBy("shard").applyInArrow(
        lambda t: price_shard(t, upper),
        "block int, contexts array<long>, prices array<float>, words array<binary>, "
        "word_counts array<long>")
    id_type = dealt.schema["doc_id"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(
        score_block, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                     "log_counts double, score double, n_bytes long")
    per_token = F.log10(F.lit(float(train_tokens + distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * per_token).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))
