"""The operators against brute-force versions, on small rows made up for these tests."""
import hashlib
import itertools
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from latewing.llm import (
    byte_bpe,
    components,
    conversation_repair,
    language,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    passage_dedup,
    personal_data,
    spelling,
    token_counts,
    top_k,
    vector_dedup,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, _doc int"


def docs(spark, texts, lang=None, source="s"):
    rows = [(i, t, lang, source, len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join(rng.choice(["".join(p) for p in itertools.product("abcdef", repeat=3)]) for _ in range(n))


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 29), (30, 31), (5, 5)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"))
    got = dict(found.collect())
    assert got == {**{i: 0 for i in range(21)}, 29: 29, 30: 29, 31: 29}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [None, "", " \n ", "one", "one", words(rng, 3000)]
    for _ in range(40):
        changed = base.split()
        for _ in range(rng.choice([0, 1, 3, 6])):
            changed[rng.randrange(len(changed))] = "new"
        texts.append(" ".join(changed))
    texts += [words(rng, 50) for _ in range(10)]
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    like = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    expected = [sum(like(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in ngram_join.link_similar_texts(docs(spark, texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == expected
    for i, j in itertools.combinations(range(len(texts)), 2):
        if like(sets[i], sets[j]):
            assert got[i].class_id == got[j].class_id
    assert all(r.kept == (r.class_id == r.doc_id) for r in got.values())
    assert ngram_join.link_similar_texts(docs(spark, [])).count() == 0


def test_pruning_keeps_similar_pairs():
    fewest = ngram_join.fewest_matches(0.8, 1e-4)
    assert 0 < fewest[16] < fewest[128] < 0.8 * 128


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    m = rng.normal(size=(120, 16))
    m[60:90] = m[0] + rng.normal(size=(30, 16)) * 0.15
    m[90] = m[1]
    rows = [(i, v.tolist(), int(i % 2), "x") for i, v in enumerate(m)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0]]
    rows += [(200 + i, v, 1, "x") for i, v in enumerate(odd)] + [(300, m[0].tolist(), None, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    got = {r.vec_id: r for r in vector_dedup.link_near_vectors(df).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(120)) >= 0.9 * (near.sum() - 120)
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(120))
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 200)

    whole = np.floor(m * 256)
    found = top_k.top_inner_products(df.where("vec_id < 120 or vec_id in (200, 203, 204)"), F.col("vec_id") % 50 == 0)
    for q in (0, 50, 100):
        order = sorted((-int(whole[i] @ whole[q]), i) for i in range(120) if i != q)[:5]
        mine = found.where(F.col("query_id") == q).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in mine] == order


def test_vectors_of_a_large_group_of_near_copies_are_linked(spark):
    rng = np.random.default_rng(4)
    m = rng.normal(size=(24_000, 64))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    m[:8000] = 0.97 * m[0] + 0.243 * m[:8000]
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = sum(int((m[i : i + 1000] @ m.T >= 0.93).sum()) for i in range(0, len(m), 1000)) - len(m)
    table = pa.table({"vec_id": np.arange(len(m)), "embedding": m.tolist(), "label": np.zeros(len(m), dtype=int)})
    found = vector_dedup.link_near_vectors(spark.createDataFrame(table)).agg(F.sum("n_links")).first()[0]
    assert 0.98 * near <= found <= near


def test_vectors_that_fall_into_topics_are_not_all_compared(spark):
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(10, 64)) / 8
    m = 0.9 * topics[np.arange(30_000) % 10] + rng.normal(size=(30_000, 64)) / 8 * 0.43
    m[20_000:] = m[:10_000] + rng.normal(size=(10_000, 64)) * 0.02
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    assert 0.75 < np.median(unit[::10] @ unit[0]) < 0.85
    number = int(5 * len(m) ** 0.5)
    pivots = vector_dedup.spread_out(unit[rng.permutation(len(m))[: 4 * number]], number)
    named = np.bincount(np.argpartition(-(unit @ pivots.T), 9, axis=1)[:, :10].ravel())
    assert (named.astype(float) ** 2).sum() < 0.25 * len(m) ** 2
    near = sum(int((unit[i : i + 1000] @ unit.T >= 0.93).sum()) for i in range(0, len(m), 1000)) - len(m)
    table = pa.table({"vec_id": np.arange(len(m)), "embedding": m.tolist(), "label": np.zeros(len(m), dtype=int)})
    found = vector_dedup.link_near_vectors(spark.createDataFrame(table)).agg(F.sum("n_links")).first()[0]
    assert 0.9 * near <= found <= near


TEXTS = ["", " ", "a  b\t c\n\n", "aaaaaaaaaaa", "▁▁x ▁", "ﬁ é ☃ 漢字 <s>", " " * 99, "ab" * 300 + " ", "it's 123!!! don't"]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(docs(spark, [*TEXTS, None]), path, budget=4).orderBy("doc_id").collect()
    for text, row in zip([*TEXTS, ""], got):
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(text)), len(text.encode()))
        assert row.budget_chars == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 4)
    counter = token_counts.TokenCounter(token_counts.model_bytes(path))
    for text in TEXTS:
        assert list(counter.prefix_counts(text)) == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_byte_bpe_equals_the_library_and_stays_exact_under_edits(spark):
    bpe = byte_bpe.ByteBPE(byte_bpe.ranks(None))
    ranks = {token: i for i, token in byte_bpe.vocabulary(byte_bpe.ranks(None)).items()}
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = lambda text: np.array(library.encode_ordinary(text), dtype="<u4").tobytes()
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs(spark, [*TEXTS, None]))).orderBy("doc_id").collect()
    for text, row in zip([*TEXTS, ""], got):
        assert (bytes(row.ids), bytes(row.decoded)) == (ids(text), text.encode())
    some = pa.array([ids("one two"), None, b""], "binary")
    assert byte_bpe.joined_tokens(some, byte_bpe.token_array(byte_bpe.ranks(None))).to_pylist() == [b"one two", None, b""]
    rng, text, edited = random.Random(1), "Hello wor", bpe.edited("Hello wor")
    for _ in range(300):
        i = rng.randint(0, len(text))
        j, new = min(len(text), i + rng.choice([0, 1, 5])), rng.choice(["ld", " ", "  x", "'s", "é", "\n\n", "12", ""])
        text = text[:i] + new + text[j:]
        edited.replace(i, j, new)
        assert (edited.text, edited.ids) == (text, ids(text))


def test_language(spark):
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(i, make("abcde" if i % 2 else "defgh", 30), "ab" if i % 2 else "de") for i in range(80)]
    rows += [(100, None, None), (101, "12 !!", "ab"), (102, "", None), (103, make("abcde", 20000), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(df.where("doc_id < 60 or doc_id > 99"))
    got = {r.doc_id: r for r in language.identify_languages(df, model).collect()}
    assert all(got[i].lang_pred == ("ab" if i % 2 else "de") for i in range(80))
    assert [got[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "ab"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.train_language_model(df.where("doc_id = 100"))
    assert {r.lang_pred for r in language.identify_languages(df, nothing).collect()} == {"und"}


def test_mix(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit(1).alias("_doc")
    )
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("none", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights)
    share = mixed.where("source is null").count() / mixed.count()
    assert mixed.columns == rows.columns and abs(share - 0.75) < 0.03 and abs(mixed.count() - 3000) < 250
    again = mixing.mix_sources(rows.repartition(3), weights)
    assert again.exceptAll(mixed).count() == 0 == mixed.exceptAll(again).count()
    assert mixing.mix_sources(rows.limit(0), weights).count() == 0
    cdf = spark.range(1).select(mixing.poisson_cdf(F.lit(900.0)).alias("c")).first().c
    assert abs(cdf[-1] - 1) < 1e-9 and cdf[0] == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    common = ["Line %d " % i + "x" * rng.choice([20, 40]) for i in range(12)]
    texts = ["\n".join(rng.choice(common) + rng.choice(["", " \t", "\r"]) for _ in range(rng.randint(0, 90))) for _ in range(30)]
    texts += [None, "", common[0].upper() + "\n" + common[0]]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    last = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    for row in line_dedup.drop_repeated_lines(docs(spark, texts)).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if last.get(key(x), row.doc_id) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_repeated_lines(docs(spark, [])).count() == 0


LICENCES = {
    "Some text.\n  released under the MIT LICENSE\nmore": ["mit"],
    "Copyright (c) Example. Licensed under the MIT License. See LICENSE in the project root for details.": ["mit"],
    "# SPDX-License-Identifier: Apache-2.0\nimport os": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "All of this, we said, is licensed under the ISC License and may be used": ["isc"],
    "no license here at all": [],
    "You may obtain the licence from the office, in case you want to copy the books of this library.": [],
}


def test_licenses(spark):
    wrapped = dict(licenses.default_templates())["mpl-2.0"].replace(" ", "\n", 3)
    texts = {**LICENCES, None: [], "": [], wrapped: ["mpl-2.0"]}
    got = licenses.find_licenses(docs(spark, list(texts))).orderBy("doc_id").collect()
    assert [[m.license for m in r.matches] for r in got] == list(texts.values())
    assert licenses.find_licenses(docs(spark, [])).count() == 0


def test_licenses_in_comments_match_brute_force(spark):
    templates = licenses.default_templates()
    comment = lambda text: textwrap.indent(textwrap.fill(text, 60), " * ")
    texts = ["int x;\n/*\n" + comment(text.replace("program", "file", 1)) + "\n */" for _, text in templates]
    for text, row in zip(texts, licenses.find_licenses(docs(spark, texts)).orderBy("doc_id").collect()):
        words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
        best = {}
        for name, template in templates:
            known = set(licenses.word_pairs(template))
            for i in range(len(words)):
                window = set(licenses.word_pairs(" ".join(words[i : i + len(known) + 1])))
                best[name] = max(best.get(name, 0), 2 * len(window & known) / (len(window) + len(known)))
        found = {m.license for m in row.matches}
        assert found == {n for n, dice in best.items() if dice >= 0.8}


def test_licenses_that_begin_otherwise(spark):
    name, text = max(licenses.default_templates(), key=lambda t: len(t[1]))
    words = text.split()
    # The first words and the sixth to eighth are made up for the test.
    changed = " ".join(["Our", "own", "start", *words[3:5], "and", "more", "words", *words[8:]])
    assert [m.license for m in licenses.find_licenses(docs(spark, [changed])).first().matches] == [name]


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    certain = "mail a.b@c.example.com a@b.c@d.e or +1 (555) 555-0100, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8"
    texts = [certain, None, "", "9" * 30000, "é " + certain, "4111 1111 1111 1111, 4111111111111112"]
    texts += [f"call +1 (555) 555-{i:04d} now" for i in range(300)] + ["call +1 (555) 555/0199 now"]
    got = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    spans = [(texts[0][s.start : s.end], personal_data.KINDS[s.kind_no]) for s in got[0].certain]
    assert spans == [
        ("a.b@c.example.com", "email"), ("a@b.c", "email"), ("+1 (555) 555-0100", "phone"), ("10.0.0.255", "ip"),
        ("1.2.3.4", "ip"), ("5.6.7.8", "ip"),
    ]
    assert [(s.start - 2, s.end - 2) for s in got[4].certain] == [(s.start, s.end) for s in got[0].certain]
    assert [(s.start, s.end) for s in got[5].certain] == [(0, 19)]
    assert not got[1].spans and not got[2].spans and not got[3].certain
    assert not got[-1].certain and len(got[-1].spans) == 1


def test_thresholds_count_every_proposal(spark):
    # 98.98 % of the first kind's rows have the label 1.
    right = spark.range(10000).select(F.lit(0.0).alias("kind"), F.lit(0.9).alias("p"), F.lit(1.0).alias("label"))
    mixed = spark.range(10000).select(F.lit(0.0), F.lit(0.8), (F.col("id") < 9796).cast("double"))
    few = spark.range(5).select(F.lit(1.0), F.lit(0.7), F.lit(0.0))
    found = lambda precision: {
        r.kind: (r.n, r.p) for r in personal_data.lowest_thresholds(right.union(mixed).union(few), precision).collect()
    }
    assert found(0.9898) == {0: (20000, 0.8), 1: (5, None), -1: (20005, 0.8)}
    assert found(0.98981) == {0: (20000, 0.9), 1: (5, None), -1: (20005, 0.9)}


def test_selector_learns_from_every_proposal(spark, monkeypatch):
    learned = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    # All numbers are made up for the test.
    personal_data.find_personal_data(docs(spark, ["order 1234567, " * 250] * 40 + ["call +1 (555) 555-0100 now"] * 50))
    assert learned[0] > 7000


def test_personal_data_of_a_rare_kind_is_selected(spark):
    # All numbers are made up for the test.
    texts = ["order 1234567, " * 250] * 100
    texts += [f"call +1 (555) 555-{i:04d} now" for i in range(300)] + ["call +1 (555) 555/0199 now"]
    got = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    assert not got[-1].certain and len(got[-1].spans) == 1
    assert not any(r.spans for r in got[:100])


def test_loosely_written_personal_data_is_added(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(11)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = []
    for i in range(400):
        texts.append(f"please mail jo{i}.ann@box{i % 7}.example.org or call +1 (555) 555-{i:04d} today")
        texts.append(f"host 10.{i % 250}.0.{i % 99} is up since 2023-01-{i % 28 + 1:02d} 12:30, order {number(7)} shipped")
    loose = {
        "please mail k.lee[at]corp[dot]example[dot]com soon": "k.lee[at]corp[dot]example[dot]com",
        "please mail k.lee (at) corp.example.com soon": "k.lee (at) corp.example.com",
        "host 10.20.30. 40 is down": "10.20.30. 40",
    }
    clean = ["scores 3, 4, 5, 6 and 7", "order 1234567 shipped on 2023-01-05 12:30", "meet @ noon. Then go"]
    found = personal_data.find_personal_data(docs(spark, [*texts, *loose, *clean])).orderBy("doc_id").collect()
    assert all(r.spans == r.certain for r in found[: len(texts)])
    got = found[len(texts) :]
    for row, (text, value) in zip(got, loose.items()):
        assert [text[s.start : s.end] for s in row.spans] == [value] and not row.certain
    assert [r.spans for r in got[len(loose) :]] == [[]] * len(clean)


def certain_by_search(text):
    """The certain spans of a text, found with Python's patterns and checks written out."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda v: 14 <= len(re.sub("[ -]", "", v)) <= 19 and luhn(re.sub("[ -]", "", v))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    return sorted(
        (m.start(), kind, m.end()) for kind, (pattern, ok) in enumerate(checks) for m in re.finditer(pattern, text) if ok(m[0])
    )


def test_certain_personal_data_matches_a_search(spark):
    rng = random.Random(3)
    parts = ["a", "é", "@", "@", ".", ".", "-", " ", "+1", "(", ")", "10", "255", "4111 1111 1111 1111", "b.c", "0", "\n", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    found = personal_data.find_personal_data(docs(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.certain] for r in found} == dict(enumerate(map(certain_by_search, texts)))
    assert all(set(r.certain) <= set(r.spans) for r in found)


def cheapest_by_search(rows):
    """All repairs of (initial, fault) turns, one turn after the other: the least (cost, edits)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(states):
        out = dict(states)
        for _ in range(3):
            for role, (cost, edits) in list(out.items()):
                for new in follow[role].replace("s", ""):
                    out[new] = min(out.get(new, (10**9,)), (cost + 5, edits + "I"))
        return out

    states = inserted({"": (0, "")})
    for initial, fault in rows:
        after = {}
        for role, (cost, edits) in states.items():
            moves = [(role, 2, "D")]
            if fault not in "bd":
                moves += [(new, (new != initial) + 5 * (fault == "t"), "K" if new == initial else "R")
                          for new in follow[role] if new == initial or new != "s"]
            for new, more, edit in moves:
                after[new] = min(after.get(new, (10**9,)), (cost + more, edits + edit))
        states = inserted(after)
    return min(states[r] for r in ("", "a") if r in states)


def test_cheapest_repairs_match_a_search():
    kinds = [i + f for i in "sua-" for f in "-bdt"]
    for n in range(4):
        for codes in itertools.product(kinds, repeat=n):
            assert conversation_repair.cheapest_edits("".join(codes)) == cheapest_by_search(codes)
    rng = random.Random(3)
    for _ in range(200):
        codes = rng.choices(kinds, weights=[6, 1, 1, 1] * 4, k=rng.randint(4, 200))
        assert conversation_repair.cheapest_edits("".join(codes)) == cheapest_by_search(codes)


def test_conversations_are_repaired(spark):
    # The chats are made up for the test.
    chats = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "user", " "), (5, "assistant", "Yes")],
        3: [(3, None, "Tell me."), (None, "system", "Be kind."), (4, "assistant", "No.")],
        4: [(0, "assistant", None)],
        None: [(0, "user", "One."), (1, "user", "Two.")],
    }
    rows = [(c, t, r, x, "clash", 7) for c, turns in chats.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string, step int")
    edits = conversation_repair.repair_conversations(df)
    got = {r.conv_id: r for r in conversation_repair.summarise_repairs(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(got[c])[1:] for c in chats] == [
        (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello!")),
        (3, 1, 1, 1, 2, 8, "DDDD", digest("")),
        (0, 0, 0, 0, 2, 1, "KRK", digest("system:Be kind.\nuser:Tell me.\nassistant:No.")),
        (0, 1, 0, 0, 0, 2, "D", digest("")),
        (0, 0, 0, 0, 1, 1, "KR", digest("user:One.\nassistant:Two.")),
    ]
    none = conversation_repair.repair_conversations(df.limit(0))
    assert conversation_repair.summarise_repairs(none).count() == 0 == none.count()


def test_a_long_conversation_is_repaired_in_pieces(spark):
    # The turns are made up for the test.
    long = spark.range(20_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0 or id = 7001, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    edits = conversation_repair.repair_conversations(long)
    assert [tuple(r) for r in edits.where("edit <> 'K'").select("turn", "edit", "role").collect()] == [(7001, "R", "assistant")]
    assert conversation_repair.summarise_repairs(edits).first().audit == "K" * 7001 + "R" + "K" * 12_998


def test_spellings_match_brute_force(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)} | {"x" * 30_000, "x" * 30_001}
    n = {w: rng.choice([3, 5, 6, 12, 40]) for w in words}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    links = {w: [v for v in words if abs(len(v) - len(w)) < 2 and near(v, w)] for w in words}
    best = {w: min(links[w], key=lambda v: (-n[v], v), default=None) for w in words}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.group_spellings(spark.createDataFrame(list(n.items()), "word string, n int")).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n[w], len(links[w]), n.get(form[w])) for w in words}
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted(spark):
    texts = ["Hello, hello ÉTÉ's HELLO", None, "", "x1hello2", "Éclair éclair Éclair Éclair"]
    got = {tuple(r) for r in spelling.count_words(docs(spark, texts)).collect()}
    assert got == {("hello", 4), ("Éclair", 3)}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(8)
    passages = [words(rng, rng.choice([12, 13, 14, 60])) for _ in range(8)]
    texts = [None, "", " \n ", "one two", passages[3], passages[3], "a " * 40, "a " * 30, words(rng, 5000)]
    for _ in range(60):
        parts = [rng.choice([words(rng, rng.randint(1, 20)), *passages]) for _ in range(rng.randint(1, 5))]
        texts.append("\t ".join(parts))
    seen, expected = set(), []
    for text in texts:
        w = (text or "").split()
        windows = [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(13)}
        seen.update(windows)
        expected.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = passage_dedup.drop_repeated_passages(docs(spark, texts))
    assert found.columns == [*docs(spark, []).columns, "n_words", "n_removed"]
    assert [(r.n_words, r.n_removed, r.text) for r in found.orderBy("doc_id").collect()] == expected
    assert passage_dedup.drop_repeated_passages(docs(spark, [])).count() == 0
    shared = docs(spark, [passages[3]] * 3).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    assert passage_dedup.drop_repeated_passages(shared).agg(F.sum("n_removed")).first()[0] == 0


def test_empty_tables_and_tables_of_nulls(spark):
    for texts in ([], [None, None]):
        df, n = docs(spark, texts), len(texts)
        model = language.train_language_model(df)
        assert language.identify_languages(df, model).where("lang_pred = 'und'").count() == n
        assert ngram_join.link_similar_texts(df).where("n_links = 0").count() == n
        assert token_counts.count_tokens(df).where("n_tokens = 0").count() == n
        assert byte_bpe.decode_ids(byte_bpe.encode_texts(df)).where("length(decoded) = 0").count() == n
        assert licenses.find_licenses(df).where("size(matches) = 0").count() == n
        assert personal_data.find_personal_data(df).where("size(spans) = 0").count() == n
        assert line_dedup.drop_repeated_lines(df).where("n_dropped = 0").count() == n
        assert mixing.mix_sources(df, mixing.tempered_weights(df)).columns == df.columns
        vectors = spark.createDataFrame([(i, None, 1) for i in range(n)], "vec_id long, embedding array<float>, label int")
        assert vector_dedup.link_near_vectors(vectors).where("n_links = 0 and kept").count() == n
        assert top_k.top_inner_products(vectors, F.lit(True)).count() == 0
