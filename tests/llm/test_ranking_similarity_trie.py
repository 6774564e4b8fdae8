"""Ranked search, shingle similarity, conversation tries and repeated passages against
brute force, on small texts and chat turns made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricescope.llm import impact_search, jobs, minhash, prefix_trie, spans

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, row long, node string"


def lowered(pattern, text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in pattern.findall(text or "")]


def made_up_texts():
    """Texts with near copies, repeated rows, and one very long text."""
    rng = random.Random(11)
    words = ["Alpha", "beta", "gamma,", "déjà", "of", "the", "x1", "it's", "end.", "ÉTÉ", "---", "a_b"]
    rows = [[i, " ".join(rng.choices(words, k=rng.randint(20, 90)))] for i in range(40)]
    for i in range(40, 80):  # chains of edits, so some links only lead over others
        own = rows[rng.randrange(i)][1].split()
        own[rng.randrange(len(own))] = f"new{i}"
        rows.append([i, " ".join(own)])
    rows += [[200, None], [201, ""], [202, " \n\t"], [203, "Two words"], [204, "two\nWORDS"], [205, "x1 " * 30000],
             [206, rows[3][1]], [3, rows[3][1]], [207, "---"]]
    return [(i, t, 1.0, 5, "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).cache()


def same_groups(rows, linked):
    label = list(range(len(rows)))
    while True:
        new = [min([label[i]] + [label[j] for j in linked[i]]) for i in range(len(rows))]
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("block", [3, 2048])
def test_shingle_groups_equal_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_NODES", block)
    rows = made_up_texts()
    sets = []
    for _, text, *_ in rows:
        words = lowered(WORD, text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    label = same_groups(rows, linked)
    first = defaultdict(lambda: math.inf)
    for (i, *_), group in zip(rows, label):
        first[group] = min(first[group], i)
    want = Counter((i, len(s), first[g], i == first[g]) for (i, *_), s, g in zip(rows, sets, label))
    assert 3 < len(set(label)) < len(rows) - 10
    assert Counter(map(tuple, minhash.near_duplicate_sets(docs).collect())) == want


def test_shingle_groups_without_ids(spark):
    rows = [(None, "a b c d e f g"), (None, "a b c d e f g"), (5, "A b c d e f g"), (None, None), (None, "alone here")]
    got = minhash.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(None, 3, 5, False)] * 2 + [(5, 3, 5, True), (None, 0, None, True),
                                                                         (None, 1, None, True)])
    assert minhash.near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_coordinates_estimate_similarity():
    hashes = minhash._scatter(np.arange(1500, dtype=np.uint64))
    joined = np.concatenate([np.sort(hashes[:1000]), np.sort(hashes[500:])])
    equal = [a == b for a, b in minhash.signatures(joined, np.array([0, 1000]), 2000)]
    assert abs(np.mean(equal) - 500 / 1500) < 0.05


def plain_ranking(docs, items, k):
    counts = [(i, Counter(lowered(TERM, t))) for i, t, *_ in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    want = []
    for item, text in items:
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) for w in lowered(TERM, text)}
        scores = []
        for i, c in counts:
            damping = 10 + 90 * sum(c.values()) * n // total
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t, w in weight.items() if c[t])
            scores += [(-score, i)] if score else []
        want += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return Counter(want)


@pytest.mark.parametrize("shard,step", [(2_000_000, 256), (40, 1)])
def test_ranked_search_equals_brute_force(spark, docs, monkeypatch, shard, step):
    monkeypatch.setattr(impact_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(impact_search, "FIRST_STEP", step)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(made_up_texts()[i][1].split(), k=6))) for i in range(20)]
    items += [(90, None), (91, "?!"), (92, "nowhere"), (93, "the THE the"), (94, made_up_texts()[5][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking(made_up_texts(), items, 7)
    assert Counter(map(tuple, impact_search.ranked_documents(docs, table, 7).collect())) == want
    assert impact_search.ranked_documents(docs.limit(0), table).count() == 0
    assert impact_search.ranked_documents(docs, table.limit(0)).count() == 0


def plain_trie(convs):
    """Node figures of {conv_id: [(role, text), ...]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return Counter((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                    leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                   for n in members)


@pytest.mark.parametrize("shard,columns,piece", [(1_000_000, 16, 50_000), (15, 1, 2), (40, 3, 1)])
def test_trie_equals_brute_force(spark, monkeypatch, shard, columns, piece):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "COLUMNS", columns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", piece)
    rng = random.Random(4)
    # Made-up chat turns: few different ones, so that many openings are shared.
    said = [("user", "hi"), ("bot", "hé"), ("user", ""), ("", "hi"), ("us", "erhi")]
    convs = {i: [said[min(int(rng.expovariate(1)), 4)] for _ in range(rng.randint(0, 6))] for i in range(120)}
    convs |= {500 + i: [said[0]] * 4 for i in range(40)} | {600: [said[0]] * 70}
    rows = [(c, None if t == 0 else t, role or None, text or None, 7)
            for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", 7)],
                                  "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert Counter(map(tuple, jobs.shared_openings(turns, ids).collect())) == plain_trie(convs)
    talked = {c: t for c, t in convs.items() if t}
    assert Counter(map(tuple, jobs.shared_openings(turns).collect())) == plain_trie(talked)
    assert jobs.shared_openings(turns.limit(0)).count() == 0


def test_removed_sentences_equal_brute_force(spark):
    """Sentences behind the first word of a repeated stretch of 52 words go; those in none of 40 words stay."""
    rng = random.Random(8)
    sentence = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(3, 14))) + ". "
    shared = [[sentence() for _ in range(rng.randint(3, 12))] for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [sentence() for _ in range(rng.randint(0, 6))]
        for _ in range(rng.randint(0, 2)):
            copy = rng.choice(shared)
            words = "".join(copy[rng.randint(0, 2):]).split(" ")
            parts += [" ".join(words[rng.randint(0, 5):])] + [sentence() for _ in range(rng.randint(0, 3))]
        texts.append("".join(parts) or "nothing. ")
    got = {r.doc_id: r.text for r in spans.remove_repeated_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    words = [t.split() for t in texts]

    def repeated(length):
        """Where in each text stretches of ``length`` words begin that occurred before."""
        seen, begin = set(), []
        for w in words:
            begin.append([])
            for at in range(len(w) - length + 1):
                stretch = tuple(w[at:at + length])
                begin[-1] += [at] if stretch in seen else []
                seen.add(stretch)
        return begin
    surely, maybe = repeated(52), repeated(40)
    removed = kept = 0
    for i, text in enumerate(texts):
        edges = spans.sentence_edges(text.encode())
        at, left = 0, got[i]
        for a, b in zip(edges, edges[1:]):
            piece = text.encode()[a:b].decode()
            until = at + len(piece.split())
            stays = left.startswith(piece)
            left = left[len(piece):] if stays else left
            if any(s < at and until <= s + 52 for s in surely[i]):
                assert not stays, (i, piece)
                removed += 1
            elif not any(s <= at and until <= s + 40 for s in maybe[i]):
                assert stays, (i, piece)
                kept += 1
            at = until
        assert not left
    assert removed > 40 and kept > 100
