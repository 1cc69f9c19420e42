"""Text operators against brute-force versions on small rows built here, odd rows included."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillscope.llm import chat, exact_dedup, language, licenses, line_dedup, mixing, near_dedup, pieces, quality, tokens
from tillscope.llm.components import connected_components
from tillscope.llm.hashing import deletions, shingles, word_hashes

DOCUMENT = "doc_id long, text string, lang string, source string, n_words string, block string"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(random.integers(0, 16, n), random.integers(0, 50, n)))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, blank, empty and missing texts, repeated rows, and columns with clashing names."""
    base = prose(1, 120)
    texts = [base, base, base.replace("alpha", "ALPHA"), base + " one more", prose(2, 80) + "\n" + prose(3, 30), prose(3, 30), None, "", " \n\t ", "é ü", "two words"]
    texts += [prose(seed, 60) for seed in range(10, 40)] + ["x " * 5000, "#$% " * 60]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "own", "own") for i, t in enumerate(texts)]
    return out + [out[4], (None, base, None, None, "own", "own")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_exact_groups_keep_the_largest_id(documents, rows):
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(documents, opening_chars=8).collect())
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = groups[text or ""]
        keep = max(i for i in ids if i is not None)
        want[(doc_id, keep, len(ids), doc_id == keep)] += 1
    assert got == want


def test_quality_counts_match_a_plain_version(documents, rows):
    got = {r.row.doc_id: r for r in quality.judge(documents).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert got[10 + 5].kept


def test_quality_limits_follow_the_group(spark):
    plain = [(i, prose(i, 60), "en", "a") for i in range(200)]
    marked = [(1000 + i, prose(i, 60).replace("alpha", "#" * (1 + i % 9)), "en", "b") for i in range(200)]
    odd = [(5000, " ".join(w + "##" for w in prose(7, 60).split()), "en", "a")]
    kept = {r.doc_id for r in quality.passing(spark.createDataFrame(plain + marked + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert 5000 not in kept and set(range(200)) <= kept
    assert len(kept & set(range(1000, 1200))) > 180


def test_one_text_passes_where_such_texts_are_common_only(spark):
    """Two groups whose words differ in length: each rejects what is usual in the other."""
    short, long = (lambda i, size=size: " ".join(w[:size].ljust(size, "x") + "y" * (k % 2) for k, w in enumerate(prose(i, 80).split())) for size in (4, 9))
    rows = [(i, short(i), "en", "chat") for i in range(150)] + [(1000 + i, long(i), "en", "law") for i in range(150)]
    rows += [(2000, short(500), "en", "law"), (2001, long(500), "en", "chat")]
    kept = {r.doc_id for r in quality.passing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {r[0] for r in rows if r[0] < 2000}


def test_unique_lines_match_a_plain_version(spark):
    line = "the quick brown fox jumps over it"
    texts = ["\n".join([line, "short", "", line]), line + "!", "shorx\n" + line[:5] + line[6:], None, "", "  \n" + line.replace("q", "Q") + "\nnew words stand here alone",
             line.replace("quick", "quiet"), "q" * 3000, "q" * 2999 + "r", "short"]
    docs = [(i, t, "own") for i, t in enumerate(texts)]

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 20 or abs(len(a) - len(b)) > 1:
            return False
        k = len(os.path.commonprefix([a, b]))
        return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]

    want, earlier = {}, []
    for doc_id, text, _ in docs:
        stay = []
        for x in (text or "").split("\n"):
            if not x.strip() or not any(near(x, e) for e in earlier):
                stay.append(x)
            if x.strip():
                earlier.append(x)
        want[doc_id] = None if text is None else "\n".join(stay)
    cleaned = line_dedup.unique_lines(spark.createDataFrame(docs, "doc_id long, text string, half string").repartition(3))
    assert cleaned.columns == ["doc_id", "text", "half"]
    assert {r.doc_id: r.text for r in cleaned.collect()} == want


def test_deletions_of_neighbours_meet():
    assert deletions("abcd")[1] == deletions("acd")[-1] == deletions("axcd")[1]
    assert len(set(deletions("abcd"))) == 5


def test_near_groups_match_all_pairs(spark, documents, rows):
    random = np.random.default_rng(3)
    more = []
    for group in range(12):
        words = prose(100 + group, int(random.integers(5, 200))).split()
        for _ in range(8):
            copy = [w if random.random() > 0.03 else "changed" for w in words]
            more.append((1000 + len(more), " ".join(copy), None, None, None, None))
    table = [r for r in rows if r[0] is not None] + more
    sets = {i: frozenset(shingles(t).tolist()) for i, t, *_ in table}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and component[a] < component[b]:
                    component[b], changed = component[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_groups(spark.createDataFrame(table, DOCUMENT)).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_words_and_shingles():
    assert len(word_hashes(b" a b\x0b\x0cc \n")) == 3
    assert (shingles("A b c d e f") == shingles("a B c\td e f")).all() and len(shingles("a b c d e f")) == 2
    assert (shingles("É b") != shingles("é b")).all() and len(shingles(" ")) == len(shingles(None)) == 0
    long = "word " * 300_000 + "end"
    assert len(word_hashes(long.encode())) == 300_001 and len(set(word_hashes(long.encode()))) == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(139, 50), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 50 for i in [50, *range(100, 140)]}}


def test_mix_meets_targets_and_repeats(spark):
    docs = [(i, f"s{i % 4}" if i % 4 else None, 1 + (i * 37) % 90) for i in range(4000)] + [(9000, "tiny", 10), (9001, "void", 0), (9002, "void", None)]
    table = spark.createDataFrame(docs, "doc_id long, source string, size long")
    mixed, sources = mixing.mix(table, block_size=5000, blocks_per_shard=4)
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum("size").alias("taken")).collect()}
    targets = {r.source: r for r in sources.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(sum(s or 0 for *_, s in docs))
    assert targets["tiny"].target == 30 and taken["tiny"] == 30
    for source in ("s1", "s2", "s3", None):
        assert taken[source] == pytest.approx(targets[source].target, abs=90)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    again = mixing.mix(table.repartition(5), block_size=5000, blocks_per_shard=4)[0]
    assert sorted(map(tuple, mixed.select("doc_id", "copy", "shard").collect())) == sorted(map(tuple, again.select("doc_id", "copy", "shard").collect()))


def test_mix_passes_over_documents_larger_than_the_need(spark):
    docs = [(1000 * s + i, f"s{s:02}", 400_000 if i == 0 else 2000 + i) for s in range(12) for i in range(250)]
    table = spark.createDataFrame(docs, "doc_id long, source string, size long")
    mixed, sources = mixing.mix(table, weights=[1], share=0.4, block_size=50_000)
    taken = {r.source: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.collect_set("doc_id").alias("ids")).collect()}
    for r in sources.collect():
        left_out = min(size for i, source, size in docs if source == r.source and i not in taken[r.source].ids)
        assert 0 <= r.target - taken[r.source].size < left_out
    assert mixed.count() == mixed.select("doc_id").distinct().count()


@pytest.mark.parametrize("top_branches", [1, 4, 1024])
def test_quotas_are_exact_and_even_wherever_they_are_split(spark, monkeypatch, top_branches):
    monkeypatch.setattr(mixing, "TOP_BRANCHES", top_branches)
    quotas = np.array([500, 3, 0, 97])
    dealt = np.zeros((7, 4), int)
    for r in mixing.split_quotas(spark, quotas, 7, seed=1).collect():
        dealt[r.shard, r.place] += r.quota
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 1 and (dealt >= 0).all()
    total = int(quotas.sum())
    assert [b.blocks.tolist() for b in mixing.split(mixing.Branch(0, 7, quotas), 7, total, 1)] == dealt.tolist()


def test_mix_carries_columns_of_any_name(spark):
    names = ["doc_id", "source", "size", "block", "source_no", "target", "copy", "partly"]
    table = spark.createDataFrame([(i, "s", 10, *["mine"] * 5) for i in range(20)], names)
    mixed = mixing.mix(table, block_size=50)[0]
    assert mixed.columns == [n for n in names if n != "copy"] + ["copy", "shard"]
    assert {tuple(r) for r in mixed.select("block", "source_no", "target", "partly").collect()} == {("mine",) * 4}


def test_language_is_told_on_held_out_texts(spark):
    english, german = "the wind and the rain were cold that day", "der Wind und der Regen waren kalt an jenem Tag"
    random = np.random.default_rng(0)
    made = [(" ".join(random.permutation(t.split())), lang) for t, lang in ((english, "en"), (german, "de")) for _ in range(40)]
    trees = language.fit(spark.createDataFrame(made + [(None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("the cold day", "own"), ("der kalte Regen", "own"), ("12 34 !", "own"), (None, "own"), ("", "own")], "text string, score string")
    got = {r.text: (r.lang_pred, 0 <= r.score <= 1) for r in language.predict(asked, trees).collect()}
    assert got == {"the cold day": ("en", True), "der kalte Regen": ("de", True), "12 34 !": ("und", True), None: ("und", True), "": ("und", True)}
    none = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.predict(asked, none).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_fitting(spark):
    texts = [(prose(i, 40), "aa") for i in range(5)] + [(prose(i, 40).upper(), "bb") for i in range(5)]
    once = language.fit(spark.createDataFrame(texts, "text string, lang string"), documents_per_language=10)
    copied = language.fit(spark.createDataFrame(texts + texts[:1] * 50 + texts[5:] * 20, "text string, lang string"), documents_per_language=10)
    assert copied.languages == once.languages == ["aa", "bb"]
    for text, _ in texts:  # runs across the ends of texts vary with their order
        assert copied.code_lengths(text) == pytest.approx(once.code_lengths(text), rel=0.01)


def test_code_lengths_match_a_plain_version():
    texts = {"aa": [prose(1, 60), "ßäü öäß"], "bb": [prose(2, 60).upper(), prose(3, 20)], "cc": ["zz"]}
    grams, seen = Counter(), {lang: Counter() for lang in texts}  # seen: (context, next byte)
    for lang, own in texts.items():
        data = "".join("\n\n\n" + t for t in own).encode()
        for i in range(3, len(data)):
            grams[lang, int.from_bytes(data[i - 3 : i + 1])] += 1
            seen[lang].update((data[i - k : i], data[i]) for k in range(4))
    together = Counter()
    for (context, _), n in sum(seen.values(), Counter()).items():
        together[context] += n

    def bits(lang, context, byte):
        after = {b: n for (c, b), n in seen[lang].items() if c == context} if together[context] >= 4 or not context else {}
        if byte in after:
            return -np.log2(after[byte] / (sum(after.values()) + len(after)))
        shorter = bits(lang, context[1:], byte) if context else 8.0
        return shorter - (np.log2(len(after) / (sum(after.values()) + len(after))) if after else 0.0)

    counts = pd.DataFrame([(lang, gram, n) for (lang, gram), n in grams.items()], columns=["lang", "gram", "n"])
    trees = language.build_trees(counts, least_context=4)
    for text in (prose(1, 8), prose(9, 8), "ALPHA1 zz ß", "漢字 never seen", ""):
        data = b"\n\n\n" + text.encode()
        plain = [sum(bits(lang, data[i - 3 : i], data[i]) for i in range(3, len(data))) for lang in trees.languages]
        assert trees.code_lengths(text) == pytest.approx(plain, rel=1e-5)


def test_context_costs_are_probabilities(spark):
    trees = language.fit(spark.createDataFrame([("abracadabra abracadabra", "xx")], "text string, lang string"), least_context=1)
    symbols = len(np.unique(trees.symbol_of))
    assert np.exp2(-trees.bits.reshape(-1, symbols)).sum(axis=1).max() < 1.01


def test_token_files_round_trip(spark, documents):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    extra = spark.createDataFrame([(500, "a  b \n c <|endoftext|> d  e "), (501, " lead"), (502, "x \x1c y")], "doc_id long, text string")
    table = documents.select("doc_id", "text").unionByName(extra)
    got = tokens.read_tokens(tokens.write_tokens(table, file, end_id=2), docs_at_once=2).orderBy("start").collect()
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    start = 0
    for r in got:
        want = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in table.collect()), key=lambda i: (i is not None, i))


def test_pieces_equal_the_reference_encoder(spark, documents, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    random = np.random.default_rng(4)
    letters = np.array(list("abcdetnhs  \n.,1é日"))
    texts = ["".join(random.choice(letters, n)) for n in random.integers(0, 60, 2000)] + ["a" * 5000, "  two   spaces ", ""]
    model, library = pieces.PieceModel(file), sentencepiece.SentencePieceProcessor(model_file=file)
    for text in texts:
        assert model.encode(text).tolist() == library.encode(text) and model.decode(model.encode(text)) == text

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(file, "rb").read())
    proto.trainer_spec.model_type = pieces.UNIGRAM
    for piece, score in zip(proto.pieces, random.uniform(-12, -6, len(proto.pieces))):
        piece.score = score if piece.type == pieces.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    model, library = pieces.PieceModel(str(tmp_path / "unigram.model")), sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    assert all(model.encode(text).tolist() == library.encode(text) for text in texts if len(text) < 100)

    decoded = pieces.decode(pieces.encode(documents, file), file).collect()
    assert all(r.decoded == (r.text or "") for r in decoded)


def test_chat_spans_and_rewritten_history(spark):
    # Made-up chat turns with the characters that the template uses itself.
    text = "</turn>\n<turn user>\\ <b>"
    turns = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x"), (None, None, "assistant", "<")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", text), ("assistant", text), ("assistant", "")]
    assert got[1].trained == text and got[None].trained == "<" and len(got[2].turns) == 2 and got[2].trained == ""

    def forgetful(messages):
        return "".join(f"[{role}]{text if i == len(messages) - 1 else '...'}" for i, (role, text) in enumerate(messages))

    formatted = chat.format_conversations(table, forgetful).where("conv_id = 1").first()
    assert formatted.rewritten_at == 1 and formatted.loss == []


def test_licenses_are_found_wherever_they_stand(spark):
    long_notice = prose(77, 170)
    notices = {**licenses.NOTICES, "long": long_notice, "too short": "see licence"}
    rows = []
    for i in range(60):
        name = list(notices)[i % (len(notices) - 1)]
        rows.append((i, f"{prose(i, i * 3)}\n({notices[name].upper()}).\n{prose(i + 500, 90 - i)}", name))
    rows += [(100, prose(5, 300), None), (101, None, None), (102, "see licence", None), (103, " ".join(long_notice.split()[:100]), None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string"), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, _, name in rows if name}


def test_standard_terms_tell_licenses_apart(spark):
    """Usual texts of licences, here with invented holders and list marks of their own."""
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
        "following conditions are met:\n * {} Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.\n * {} Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.\n"
    )
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY {} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.\n'
    last = "{} Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    two = bsd.format("1.", "2.") + disclaimer.format("JO DOE")
    three = bsd.format("1.", "2.") + last.format("3.") + disclaimer.format("EXAMPLE WORKS")
    four = bsd.format("1.", "2.") + (
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by Example Works and its contributors.\n"
    ) + last.format("4.") + disclaimer.format("EXAMPLE WORKS")
    header = (
        "Sample is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."
    )
    isc = (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."
    )
    texts = [
        (mit, {"MIT"}), (isc, {"ISC"}), (two, {"BSD-2-Clause"}), (three, {"BSD-3-Clause"}), (four, {"BSD-4-Clause"}),
        (bsd.format("", "") + last.format("*") + disclaimer.format("US"), {"BSD-3-Clause"}), (three + two, {"BSD-2-Clause", "BSD-3-Clause"}),
        (header.format("General", 2), {"GPL-2.0"}), (header.format("General", 3), {"GPL-3.0"}), (header.format("Lesser General", 2.1), {"LGPL-2.1"}),
        (header.format("Lesser General", 3), {"LGPL-3.0"}), (header.format("Affero General", 3), {"AGPL-3.0"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted by nobody.", set()),
    ]
    rows = [(i, f"{prose(i, i * 40)}\n{text}\n{prose(i + 50, 300)}") for i, (text, _) in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (_, names) in enumerate(texts) for name in names}


def test_empty_tables(nothing):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    sized = nothing.withColumn("size", F.lit(1))
    for result in (
        exact_dedup.exact_groups(nothing), quality.passing(nothing), line_dedup.unique_lines(nothing), near_dedup.distinct_documents(nothing),
        mixing.mix(sized)[0], licenses.find_licenses(nothing), tokens.read_tokens(tokens.write_tokens(nothing, file, 2)),
    ):
        assert result.count() == 0


def test_stages_keep_the_columns(documents):
    for stage in (quality.passing, line_dedup.unique_lines, near_dedup.distinct_documents, mixing.mixed_documents):
        result = stage(documents)
        assert result.columns == documents.columns
        assert {r.block for r in result.select("block").distinct().collect()} == {"own"}


def test_near_lines_of_documents_without_id(spark):
    first, near = "a line that is long enough", "a line that is long enougH"
    cleaned = line_dedup.unique_lines(spark.createDataFrame([(None, first), (2**60 + 1, near), (2**60 + 3, first + "\nnew")], "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in cleaned.collect()} == {(None, first), (2**60 + 1, ""), (2**60 + 3, "new")}


def test_names_of_special_tokens_in_texts(spark):
    """Made-up texts that name the end-of-text token: as the library encodes them by default, or as ordinary text."""
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|>b c", "plain words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for special_names in (True, False):
        tokenizer.encode_special_tokens = not special_names
        got = tokens.read_tokens(tokens.write_tokens(table, file, 2, special_names=special_names)).collect()
        assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {
            i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(texts)
        }


def test_verified_pieces_equal_encoding_then_decoding(spark, documents):
    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    marked = documents.unionByName(documents.limit(1).withColumn("text", F.lit("a▁b")))
    both = pieces.decode(pieces.encode(marked, file), file).select("ids", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))
    got = pieces.encode_and_verify(marked, file).select("ids", "restored")
    assert Counter((tuple(r.ids), r.restored) for r in got.collect()) == Counter((tuple(r.ids), r.restored) for r in both.collect())
    assert pieces.encode_and_verify(marked.limit(0), file).count() == 0
