"""Corpus operators against brute force, on small texts made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricescope.llm import (context_tree, exact_dedup, mixing, packing, pseudonyms, quality, search,
                            simhash, spans, stages, token_files, tokens)

SCHEMA = "doc_id long, text string, source string, score double"


def made_up_rows():
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "d\u00e9j\u00e0", "of", "the", "x1", "it's", "end."]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(3, 60))), f"s{i % 3}", 0.0) for i in range(60)]
    rows += [(100, rows[0][1], "s0", 1.0), (101, rows[0][1].replace(" ", "  \n"), None, 1.0),
             (102, None, None, None), (103, "", "s9", None), (104, " \t ", "s1", None),
             (105, "word " * 9000, "s1", None), (106, "the", "s2", None), (7, rows[7][1], "s1", 0.0)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def lowered(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]


def test_exact_duplicates(docs, empty):
    same = {}
    for i, t, *_ in made_up_rows():
        same.setdefault(re.sub("[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = Counter((i, min(ids), len(ids), i == min(ids)) for ids in same.values() for i in ids)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_filters_merge_without_loss():
    a, b = (np.random.default_rng(s).integers(0, 1 << 63, 500).astype(np.uint64) for s in (1, 2))
    a[:50] = b[:50]
    merged = exact_dedup.merge_filters([exact_dedup.build_filter(a), exact_dedup.build_filter(b)])
    keys, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    assert (exact_dedup.filter_fingerprints(merged) == keys).all() and (merged["counter"] == counts).all()


def test_near_duplicates_with_split_groups(docs, empty, spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    base = rng.getrandbits(64)
    values = {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for _ in range(60)}
    values = sorted(values | {rng.getrandbits(64) for _ in range(40)})
    label = list(range(len(values)))
    for _ in values:
        label = [min(label[j] for j, y in enumerate(values) if (x ^ y).bit_count() <= 3) for x in values]
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == label
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    words = lowered(made_up_rows()[5][1])
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    assert got[5].fingerprint == f"{want:016x}" and got[102].fingerprint == "0" * 16
    assert got[100].component_id == got[0].component_id
    assert simhash.near_duplicates(empty).count() == 0


def test_cached_encoding_equals_plain_encoding():
    encoder = tokens.CachedEncoder(tokens.default_tokenizer(), cached=50)
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "\u00e9", "'s", "!", "12", "\u00a0", "\u3000", "\u0085",
             "\x1c", "\u65e5", "<|endoftext|>", "\u2028", "<|endof", "text|>"]
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5)] + [None]
        ids, at = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            plain = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[at[i]:at[i + 1]].tolist() == plain
    assert encoder.encode(pa.array(["end<|endoftext|>start"]))[0].tolist() == [437, 50256, 9688]


def plain_ids():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID]
            for i, t, *_ in made_up_rows()}


def test_token_files_round_trip(docs, empty, spark, workdir):
    want = plain_ids()
    for name, table in (("full", docs), ("empty", empty)):
        path = os.path.join(workdir, name)
        token_files.write_token_files(table, path)
        rows = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert len(rows) == table.count()
        at = 0
        for row in rows:
            assert (row.start, row.ids) == (at, want[row.doc_id])
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
            at += row.n_tokens
        assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)


def test_words_go_straight_to_the_model():
    encoder = tokens.CachedEncoder(tokens.default_tokenizer())
    plain, others = encoder.tokenizer, []

    class Watched:
        model = plain.model

        def encode_batch_fast(self, texts, **options):
            others.extend(texts)
            return plain.encode_batch_fast(texts, **options)
    encoder.tokenizer = Watched()
    text = "Some words, d\u00e9j\u00e0 vu  it's x1 Unbelievableness"
    assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert others and not any(re.fullmatch(" ?[A-Za-z]+", t) for t in others)


def test_reading_token_files_does_not_shuffle_them(docs, spark, workdir):
    path = os.path.join(workdir, "full")
    token_files.write_token_files(docs, path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_files.read_token_files(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([2 ** i for i in range(40)] + [0]), 8)
    assert lengths.max() == 8 and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_packing(docs, empty):
    want, sequences = plain_ids(), {}
    pieces = packing.pack_sequences(docs, capacity=64).collect()
    for p in pieces:
        ids = want[p.doc_id][p.start:p.start + p.length]
        assert len(ids) == p.length and p.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(want[i]) for i, *_ in made_up_rows())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_sequences(empty).count() == 0
    assert packing.fullest_combination({6: 1, 5: 2, 4: 1, 3: 1}, 10) == {6: 1, 4: 1}


def test_mixing(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.size == r.taken == 0 or r.taken in (0, r.size, 2 * r.size) for r in rows)
    sizes, weights = Counter(), {}
    for _, text, source, _ in made_up_rows():
        sizes[source] += len(split(text))
    for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s))):
        weights[source] = (5, 2, 1)[n % 3]
    target, open_ones, left = {}, dict(weights), 1.5 * sum(sizes.values())
    while open_ones:  # share by weight, close what is full, share the rest
        level = left / sum(open_ones.values())
        full = [s for s, w in open_ones.items() if level * w >= 2 * sizes[s]]
        for s in full or list(open_ones):
            target[s] = min(2 * sizes[s], level * open_ones.pop(s))
            left -= target[s] if full else 0
    assert {round(r.target, 6) for r in rows} == {round(t, 6) for t in target.values()}
    assert mixing.mix_sources(empty).count() == 0


def test_base_score_and_normalised_model(docs, empty):
    known, texts = Counter(), {}
    for i, text, *_ in made_up_rows():
        texts[i] = [*lowered(text), "\n"]
        if zlib.crc32(str(i).encode()) % 7 != 2:
            known.update(texts[i])
    total, distinct = sum(known.values()), len(known)
    for r in context_tree.score_texts(docs).collect():
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0
    assert context_tree.score_texts(empty).count() == 0


def test_context_probabilities_add_up_to_one():
    rng = np.random.default_rng(0)
    contexts = np.unique(rng.integers(97, 100, (40, context_tree.DEPTH)), axis=0)
    base = sum(contexts[:, i].astype(np.int64) << 8 * (context_tree.DEPTH - i)
               for i in range(context_tree.DEPTH))
    keys = (base[:, None] + np.arange(256)).ravel()
    counts = rng.poisson(0.1, len(keys)).astype(float)
    keys = np.sort(keys)
    for known in counts, np.zeros(len(keys)):
        upper = context_tree.upper_levels(*context_tree.shared_nodes(keys, known))
        sums = 10 ** context_tree.price_contexts(keys, known, upper)
        assert np.allclose(sums.reshape(-1, 256).sum(axis=1), 1)


def test_scores_equal_a_recursive_context_tree(spark, monkeypatch):
    rng = random.Random(5)
    texts = {i: "".join(rng.choices("abB \u00e9", k=rng.randint(0, 40))) for i in range(40)}
    depth, counts = context_tree.DEPTH, Counter()

    def decisions(text):
        """(bytes before, nearest first; earlier bits; bit) of every decision."""
        stream = b"\n" * depth + b"".join(w.encode() + b" " for w in lowered(text)) + b"\n"
        for at in range(depth, len(stream)):
            bits = f"{stream[at]:08b}"
            for i in range(8):
                yield stream[at - depth:at][::-1], bits[:i], int(bits[i])

    below = {}
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for context, bits, bit in decisions(text):
                for d in range(depth + 1):
                    counts[context[:d], bits, bit] += 1
                    if d:
                        below.setdefault((context[:d - 1], bits), set()).add(context[:d])

    def both(context, bits):
        return counts[context, bits, 0], counts[context, bits, 1]

    def estimate(context, bits):
        zeros, ones = both(context, bits)
        return (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5)
                - math.lgamma(zeros + ones + 1) - math.log(math.pi))

    @cache
    def children(context, bits):
        return sum(weighted(c, bits) for c in below[context, bits])

    def weighted(context, bits):
        own = estimate(context, bits)
        return own if len(context) == depth else float(np.logaddexp(own, children(context, bits))) - math.log(2)

    def one(context, bits, d=0, last=0.5):
        zeros, ones = both(context[:d], bits)
        if not zeros + ones:
            return last
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return own
        share = 1 / (1 + math.exp(children(context[:d], bits) - estimate(context[:d], bits)))
        return share * own + (1 - share) * one(context, bits, d + 1, own)

    want = {i: sum(math.log10(one(c, bits) if bit else 1 - one(c, bits)) for c, bits, bit in decisions(t))
            for i, t in texts.items()}
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 200)  # several blocks
    rows = context_tree.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(want)
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-5) for r in rows)


def test_search_equals_brute_force(docs, empty):
    texts = [(i, Counter(lowered(t))) for i, t, *_ in made_up_rows()]
    asked = docs.where("doc_id < 10")
    n = len(texts)
    df = Counter(w for _, c in texts for w in c)
    mean = sum(sum(c.values()) for _, c in texts) / n
    got = {}
    for r in search.similar_documents(docs, asked, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.doc_id)
    for q, terms in texts:
        if q >= 10:
            continue
        scores = []
        for i, c in texts:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            s = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm)
                    for w in terms if w in c)
            if s > 0 and i != q:
                scores.append((-round(s, 9), i))
        assert got[q] == [i for _, i in sorted(scores)[:5]]
    assert search.similar_documents(empty, empty).count() == 0


def test_counted_terms_are_handed_on_in_bounded_parts():
    texts = [f"common w{i} w{i + 1}" for i in range(400)]
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[i:i + 10])], ["text"]) for i in range(0, 400, 10)]
    parts = [b.to_pydict() for b in search.document_frequencies(iter(batches), most=50)]
    assert len(parts) > 5 and max(len(p["term"]) for p in parts) <= 50 + 12 + 1
    total = Counter()
    for part in parts:
        for term, n in zip(part["term"], part["n"]):
            total[term] += n
    want = Counter(xxhash.xxh64_intdigest(w) for text in texts for w in text.split())
    assert {t % 2**64: n for t, n in total.items() if t} == want
    assert (sum(sum(p["docs"]) for p in parts), sum(sum(p["words"]) for p in parts)) == (400, 1200)


def test_own_rows_take_no_places_in_search():
    texts = ["a b c"] * 12 + ["a b x", "a y z w"]
    table = pa.table({"doc_id": [1] * 12 + [2, 3], "text": texts})
    term = search.text_terms(pa.array(["a"]))[1]
    query = search.pack_queries(pa.table({"query_id": [1], "term": term, "n": [14], "part": [0]}))
    assert search.search_shard(table, query, 14, 3.0, 2).column("doc_id").to_pylist() == [2, 3]


@pytest.mark.parametrize("cells", [1, 2000, 10**6])
def test_shard_answers_many_queries_at_once(monkeypatch, cells):
    monkeypatch.setattr(search, "TABLE_CELLS", cells)
    monkeypatch.setattr(search, "SLICE_CELLS", 20_000)
    calls, top = [], search.ShardIndex.top
    monkeypatch.setattr(search.ShardIndex, "top", lambda *args: calls.append(1) or top(*args))
    texts = [" ".join(f"w{i * j % 83 % (3 + i % 31)}" for j in range(i % 17)) for i in range(400)]
    ids = [i % 390 for i in range(400)]  # some ids occur twice
    counts = [Counter(t.split()) for t in texts]
    df = Counter(w for c in counts for w in c)
    asked = sorted({(ids[i], w) for i in range(0, 400, 4) for w in counts[i]})
    hashed = {w: search.text_terms(pa.array([w]))[1][0] for w in df}
    queries = search.pack_queries(pa.table({
        "query_id": [q for q, _ in asked], "term": [hashed[w] for _, w in asked],
        "n": [df[w] for _, w in asked], "part": [0] * len(asked)}))
    found = search.search_shard(pa.table({"doc_id": ids, "text": texts}), queries, 400, 8.0, 10).to_pylist()
    want = []
    for query in sorted({q for q, _ in asked}):
        terms = [w for q, w in asked if q == query]
        scores = [(-round(sum(math.log(1 + (400 - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2
                              / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / 8)) for w in terms if w in c), 9), i)
                  for i, c in zip(ids, counts) if i != query]
        want += [(query, i, -s) for s, i in sorted(scores)[:10] if s < 0]
    assert [(r["query_id"], r["doc_id"]) for r in found] == [w[:2] for w in want]
    assert all(math.isclose(r["score"], w[2], abs_tol=2e-9) for r, w in zip(found, want))
    assert len(calls) < len({q for q, _ in asked}) / 2


def test_repeated_passages_stay_once(spark, empty):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n)) + "."
    passage = " ".join([words("p", 20), words("q", 15), words("r", 18)])
    rows = [(1, f"{words('a', 30)} {passage} {words('b', 30)}"), (2, f"{words('c', 9)} {passage} {words('d', 30)}"),
            (3, passage), (4, None), (5, words("p", 20)), (6, words("p", 20))]
    got = {r.doc_id: (r.text, r.removed_words) for r in
           spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{words('c', 9)} {words('d', 30)}", 53), 3: ("", 53), 4: ("", 0),
                   5: (rows[4][1], 0), 6: (rows[5][1], 0)}
    # Rows without an id of their own, at the same sentence and in texts of other lengths.
    rows = [(None, f"{passage} {words('a', 30)}"), (None, f"{passage} {words('b', 30)}"),
            (None, words("c", 9)), (7, f"{words('d', 9)} {passage}"), (7, words("e", 60))]
    got = spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text.strip()) for r in got) == Counter([
        (None, words("a", 30)), (None, words("b", 30)), (None, words("c", 9)), rows[3], rows[4]])
    assert spans.remove_repeated_spans(empty).count() == 0


def test_whole_sentences_of_any_long_repeated_stretch_share_a_span():
    rng = random.Random(6)
    for _ in range(300):
        sizes = [rng.choice([1, 5, 12, 30, 39, 40, 41, 70]) for _ in range(12)]
        words = [f"w{rng.random()}" + "." * (i + 1 in np.cumsum(sizes)) for i in range(sum(sizes))]
        begin = rng.randrange(len(words) - 51)
        shared = words[begin:begin + rng.randint(51, 120)]
        texts = [" ".join([*(f"{name}{i}" for i in range(rng.randint(1, 60))), *shared, name, "end."]).encode()
                 for name in "ab"]
        found = [spans.sentence_spans(t) for t in texts]
        both = set(found[0][0]) & set(found[1][0])
        for text, (hashes, first, last) in zip(texts, found):
            gone = {i for h, a, b in zip(hashes, first, last) if h in both for i in range(a, b + 1)}
            ends = [i for i, w in enumerate(shared) if w.endswith(".")]
            assert gone == set(range(1, len(ends)))


def test_pseudonyms_keep_format_and_links(spark, empty):
    # Invented personal data.
    text = "4111 1111 1111 1111, 4111111111111112, 2024-02-29, +1 (212) 555-0100, ab.1@example.com, 10.0.0.1"
    rows = [(1, text), (2, "card 4111111111111111"), (3, None), (4, "plain 12")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    card, other, date, phone, mail, ip = got[1].text.split(", ")
    assert card != text[:19] and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", card) and other == "4111111111111112"
    assert got[2].text == "card " + card.replace(" ", "")
    assert re.fullmatch(r"\d{4}-02-29", date) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone)
    assert mail.endswith("@example.com") and "ab.1" not in mail and ip != "10.0.0.1"
    assert (got[3].text, got[4].text, got[4].replaced) == ("", "plain 12", 0)
    # Made-up card numbers beside other numbers; the last two have 19 digits and unusual groups.
    new, long = card.replace(" ", ""), "4000 0000 0000 0000 006"
    beside = {"4111 1111 1111 1111 12/27": f"{card} 12/27", "4111111111111111 123": f"{new} 123",
              "4111 1111 1111 1111 123": f"{card} 123", "12 4111 1111 1111 1111": f"12 {card}",
              "12 345 4111111111111111 1": f"12 345 {new} 1", long: None, "41 11 11 11 11 11 11 11": None}
    found = pseudonyms.pseudonymize(spark.createDataFrame(
        list(enumerate(beside)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    for row, (before, after) in zip(found, beside.items()):
        assert row.text == after if after else row.text != before and row.replaced == 1
    assert pseudonyms.pseudonymize(empty, "key").count() == 0
    days = spark.range(73049).select("id", F.expr(
        "date_format(date_add(date'1900-01-01', int(id)), 'yyyy-MM-dd')").alias("text"))
    assert pseudonyms.pseudonymize(days, "key", "id").select("text").distinct().count() == 73049


def test_quality_on_held_out_documents(spark, empty):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        good = rng.random() < 0.7
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(40)]
        rows.append((i, " ".join(words) + "." if good else "### ".join(words), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.classify_quality(table, table).join(table, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in got) > 0.95 * len(got)
    assert quality.classify_quality(empty, table).count() == 0
    assert {r.score for r in quality.classify_quality(table, table.limit(0)).collect()} == {0.5}


def test_pipeline_steps_keep_columns(docs, empty, spark):
    for step in (stages.drop_exact_duplicates, stages.drop_near_duplicates, stages.mix_to_targets):
        assert step(spark, docs, "").columns == docs.columns
        assert step(spark, empty, "").count() == 0
    left = [r.doc_id for r in stages.drop_exact_duplicates(spark, docs, "").collect()]
    assert len(left) == len(set(left)) and 100 not in left and 0 in left


def test_pipeline_steps_tell_rows_without_own_ids_apart(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(12)]
    ids = [None] * 6 + [1, 1, 1, 2, 3, 4]
    rows = [(i, t, "s", 0.0) for i, t in zip(ids, texts)]
    copies = [(None, texts[0], "s", 0.0), (1, texts[6], "s", 0.0), (9, texts[11], "s", 0.0), (None, texts[9], "s", 0.0)]
    table = spark.createDataFrame(rows + copies, SCHEMA)
    want = Counter(zip(ids, texts))
    for step in (stages.drop_exact_duplicates, stages.drop_near_duplicates):
        assert Counter((r.doc_id, r.text) for r in step(spark, table, "").collect()) == want
    mixed = Counter((r.doc_id, r.text) for r in stages.mix_to_targets(
        spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert set(mixed) == set(want) and sum(mixed.values()) == 18
