"""Fingerprints, the tree of shared openings and hard negatives against plain versions on small rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.llm import fingerprints, hard_negatives, prefix_trie


def letters(seed, n):
    return "".join(np.random.default_rng(seed).choice(list("abcdefgh éß"), n))


def test_kept_hashes_are_the_rightmost_smallest_of_each_window():
    text = letters(1, 300) + "ab" * 40 + letters(2, 100)
    hashes = fingerprints.gram_hashes(text, 7)
    assert len(hashes) == len(text) - 6 and len({(text[i : i + 7], h) for i, h in enumerate(hashes)}) == len({text[i : i + 7] for i in range(len(hashes))})
    want = set()
    for start in range(len(hashes) - 8):
        window = hashes[start : start + 9].tolist()
        want.add(start + max(i for i, h in enumerate(window) if h == min(window)))
    kept, positions = fingerprints.winnow(text, 7, 9)
    assert positions.tolist() == sorted(want) and kept.tolist() == hashes[sorted(want)].tolist()


def test_long_texts_in_pieces_equal_one_piece(monkeypatch):
    text = letters(3, 5000)
    whole = fingerprints.winnow(text)
    monkeypatch.setattr(fingerprints, "PIECE", 97)
    for one, other in zip(whole, fingerprints.winnow(text)):
        assert one.tolist() == other.tolist()


def test_a_long_enough_shared_passage_is_always_found():
    reach = fingerprints.GRAM + fingerprints.WINDOW - 1
    for seed in range(30):
        passage = letters(seed, reach)
        marks = [fingerprints.winnow(letters(seed + a, 50 + 7 * seed) + passage + letters(seed + b, 200))[0] for a, b in ((100, 200), (300, 400))]
        assert set(marks[0].tolist()) & set(marks[1].tolist())


def test_compared_columns(spark):
    same, other = letters(5, 400), letters(6, 400)
    rows = [(1, same, same, other, "own"), (2, None, "", "x", "own"), (3, same, same[:200] + other[:200], None, "own"), (3, same, same, same, "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, a string, b string, marks string")
    got = [(r.doc_id, r.a_likeness, r.b_likeness, len(r.marks.hashes)) for r in fingerprints.compare(table.coalesce(1), ["a", "b"]).collect()]
    assert [g[:3] for g in got[:2]] == [(1, 1.0, 0.0), (2, 1.0, 0.0)] and 0.3 < got[2][1] < 0.7 and got[2][2] == 0.0 and got[3][1:3] == (1.0, 1.0)
    assert got[1][3] == 0 and fingerprints.fingerprint(table).where("size(marks.hashes) = 0").count() == 1
    assert fingerprints.compare(table.limit(0), ["a"]).count() == 0


def plain_trie(conversations):
    """Every opening as a dictionary key; conversations are (id, tuple of (role, text))."""
    members, children = {}, {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    leaves, saves, out = {}, {}, set()
    for opening in sorted(members, key=len, reverse=True):
        below, ids = children.get(opening, []), members[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saves[opening] = sum(saves[c] for c in below) + (len(ids) - 1) * (len(opening[-1][1]) if opening else 0)
        ends = ",".join(str(i) for i, size in sorted(ids) if size == len(opening))
        parent = min(members[opening[:-1]])[0] if opening else None
        out.add((min(ids)[0], len(opening), parent, len(ids), len(below), leaves[opening], saves[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("parts", [1, 7])
def test_trie_matches_a_plain_version(spark, parts):
    """Many runs force openings to be merged across their edges; made-up turns."""
    random = np.random.default_rng(parts)
    conversations = []
    for i in range(-20, 400):
        turns = tuple((("user", "assistant")[t % 2], "aé"[random.integers(0, 2)] * int(random.integers(0, 3))) for t in range(random.integers(0, 7)))
        conversations.append((i * 31, turns if i % 3 else (("user", "hi"), ("assistant", "hello"))))
    rows = [(i, [{"role": r, "text": t} for r, t in turns] or None, "own") for i, turns in conversations] + [(None, None, "own")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, depth string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        got = [tuple(r) for r in prefix_trie.prefix_trie(table).select(*columns).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "b", "y"), (1, None, None, "x"), (1, 1, "a", None), (1, 1, "a", None), (2, 0, "a", "z"), (None, 0, "a", "z")]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("", "x"), ("a", ""), ("a", ""), ("b", "y")], 2: [("a", "z")]}


def test_trie_of_no_conversations_and_of_empty_ones(spark):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    got = prefix_trie.prefix_trie(spark.createDataFrame([(5, []), (3, None)], schema)).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.ends_sha256) for r in got] == [(3, 0, 2, 1, hashlib.sha256(b"3,5").hexdigest())]


def plain_negatives(rows, is_anchor, scale=256):
    points = sorted({r[0]: r for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]), reverse=True)}.values())
    whole = {i: [math.floor(scale * x) for x in v] for i, _, v in points}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = set()
    for anchor, label, _ in points:
        if not is_anchor(anchor):
            continue
        order = sorted((-score(anchor, i), i, other) for i, other, _ in points if i != anchor)
        for p, positive, _ in [o for o in order if o[2] == label][:5]:
            near = [(i, -s) for s, i, other in order if other != label and -50 * p <= -100 * s <= -95 * p][:3]
            out |= {(anchor, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(near)}
    return out


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    """Small blocks and groups, tight clusters where bounds exclude rows, ties, repeats and rows that can't take part."""
    random = np.random.default_rng(9)
    centres = random.normal(size=(6, 4))
    rows = [(i, int(i % 5), (centres[i % 6] + random.normal(size=4) * (0.01 if i % 4 else 1)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 3, rows[10][2]) for i in range(20)] + [rows[3], (4, 4, [9.0] * 4)]
    unusable = [(None, 1, rows[0][2]), (2001, None, rows[0][2]), (2002, 1, None), (2003, 1, [1.0, None, 1.0, 1.0]), (2004, 1, [float("nan")] * 4), (2005, 1, [float("inf")] * 4)]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 16)
    table = spark.createDataFrame([(*r, "own") for r in rows + unusable], "vec_id long, label int, embedding array<float>, block string")
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 5 == 0)
    # The anchors' copies for all stripes would outgrow any machine that had to hold them at once.
    plan = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [stripe" in plan
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_spare_exact_scores():
    random = np.random.default_rng(4)
    centres = random.normal(size=(8, 16)) * 100
    rows, anchors = (centres.repeat(n, axis=0) + random.normal(size=(8 * n, 16)) for n in (200, 10))
    scored = 0
    for i, chosen, scores in hard_negatives.search(anchors, rows, lambda i, low, high: high >= 0.9 * (anchors[i] ** 2).sum()):
        exact = rows @ anchors[i]
        assert np.allclose(scores, exact[chosen]) and set(np.flatnonzero(exact >= 0.9 * (anchors[i] ** 2).sum())) <= set(chosen)
        scored += len(chosen)
    assert scored < 0.5 * len(anchors) * len(rows)
