"""Corpus operators against plain Python versions, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulefold.llm import (language_id, license_scan, near_duplicates, nearest_neighbours, packing, quality_rules,
                          repeated_spans, sharding, source_mixing, toxicity)

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, node string, label string, band int"


def words(rng, n):
    return [rng.choice("ka lo mi nu pe ra si tu vo we xi yo za".split()) + rng.choice("bdfgk") + str(rng.randrange(40))
            for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, edits of edits, a shared passage, ties, nulls, short, empty and very long texts."""
    rng = random.Random(5)
    base, passage = words(rng, 90), words(rng, 45)
    out = [" ".join(base)] * 4
    chain = list(base)
    for _ in range(6):  # each copy changes one more word, so the ends of the chain differ much
        chain = list(chain)
        chain[rng.randrange(90)] = "edit" + str(rng.random())
        out.append(" ".join(chain))
    out += [" ".join(words(rng, 30) + passage + words(rng, 30)) for _ in range(5)]
    out += [" ".join(words(rng, 60)) for _ in range(10)]
    out += [None, "", " \n\t ", "one", "One", "two words", "la " * 60, "la " * 25, " ".join(words(rng, 30_000)),
            "café 你好 \U0001f600 " * 12, "a\x0bb\x0cc\r\nd"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, None, "x", None, i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LAYOUT).repartition(3)


def shingle_components(texts):
    """Each text's shingle set and its component, from a comparison of all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:  # labels settle in at most as many rounds as there are texts
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    return sets, component


def test_near_duplicates(docs, texts):
    sets, component = shingle_components(texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (component[i] == i) for i in got)


def test_near_duplicates_by_hubs_alone(docs, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TEXT", 0)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == want


def test_near_duplicates_in_a_large_group_of_edited_copies(spark, monkeypatch):
    """Many copies are too far from the text they stem from, but some of those are close to each other."""
    rng = random.Random(8)
    base = words(rng, 120)
    texts = []
    for i in range(90):
        copy = list(base)
        if i % 3 == 0:  # a branch with an insert of its own
            copy[40:40] = [f"branch{i % 4}w{k}" for k in range(30)]
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        texts.append(" ".join(copy[:len(copy) - rng.randrange(25)]))
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TEXT", 0)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()}
    component = shingle_components(texts)[1]
    assert len(set(component)) > 5
    assert [got[i] for i in range(len(texts))] == component


def test_remove_repeats(docs, texts):
    seen = {}
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(docs).collect()}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        gone = set()
        for s in range(len(w) - 19):
            if seen.setdefault(tuple(w[s:s + 20]), (i, s)) != (i, s):
                gone.update(range(s, s + 20))
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone)), i
        assert (got[i].text or "").encode().split() == [x for k, x in enumerate(w) if k not in gone]
    assert got[texts.index(None)].text is None


def test_remove_repeats_sends_no_list_of_places(docs, monkeypatch):
    """Such a list grows with the corpus, and a broadcast table is built in the driver's memory."""
    def refuse(df):
        raise AssertionError("a table is broadcast")

    monkeypatch.setattr(repeated_spans.F, "broadcast", refuse)
    assert repeated_spans.remove_repeats(docs).where("n_removed > 0").count() > 5


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 12)).astype(np.float32)
    x[100:160] = x[7]  # equal vectors, more than any query returns
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [float("inf")] + [1.0] * 11), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = x.astype(float)
    hits = 0
    for q in range(0, 700, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(700), -scores))[:20]
        hits += len({v for v, _ in got[q]} & set(best.tolist()))
        assert len(got[q]) == 20 and all(s == pytest.approx(scores[v]) for v, s in got[q])
        assert got[q] == sorted(got[q], key=lambda r: (-r[1], r[0]))
    assert sorted(got) == list(range(0, 700, 20)) and hits >= 0.9 * 700


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 4096 or at & (at - 1) == 0


def test_packing_limits_segments_and_loss(spark):
    """Made-up chat turns: prompts bear no loss."""
    chats = spark.createDataFrame([(i, "why " * (i % 9), "because " * (i % 40)) for i in range(300)],
                                  "doc_id long, asked string, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(chats, path, prompt_col="asked", length=256, segments=8, loss_tokens=128).collect()
    sizes = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        prompt = r.doc_id % 9
        loss = max(r.start + r.length - max(r.start, prompt), 0)
        sizes[r.sequence_id] = [a + b for a, b in zip(sizes[r.sequence_id], (r.length, 1, loss))]
    assert all(n <= 256 and s <= 8 and loss <= 128 for n, s, loss in sizes.values())
    assert sum(r.length for r in rows) == sum(i % 9 + i % 40 + 1 for i in range(300))


def test_sharding(docs, texts):
    rows = sharding.assign_shards(docs, [1.0] * 6).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 6)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sharding_follows_weights(spark):
    shard = sharding.rendezvous(F.col("id"), [1.0, 3.0])
    share = spark.range(20_000).select(shard.alias("s")).agg(F.avg("s")).first()[0]
    assert share == pytest.approx(0.75, abs=0.02)


def test_license_scan(spark):
    texts = ["See the MIT-License. GNU General\nPublic License, version 3 or later!", "CC BY-NC 4.0; cc by", None, "",
             "a license to cook", "the Apache License 2.0 apache license", "émit license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.licenses for r in license_scan.scan_licenses(rows).orderBy("doc_id").collect()]
    plain = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert [g.n_words for g in got] == [len(w) for w in plain]
    for g, w in zip(got, plain):
        want = [(i, i + len(p.split()), label) for p, label in license_scan.PHRASES.items()
                for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
        assert sorted((p.start, p.stop, p.label) for p in g.phrases) == sorted(want)
    found = [[d.label for d in g.detections] for g in got]
    assert found[0] == ["mit", "gpl-3-or-later"]  # the longer match holds "gpl" and "gpl-3"
    assert found[1] == ["cc-by-nc-4.0", "cc-by"] and found[2:5] == [[], [], []]
    assert found[5] == ["apache-2.0", "apache"] and found[6] == []
    assert len(license_scan.rules()) > 200 and all(0 <= g.score < 1 for g in got)


def test_license_short_forms_and_identifiers(spark):
    want = {"This program is distributed under GPLv2.": "gpl-2", "GPLv3 or later": "gpl-3-or-later", "LGPLv2.1": "lgpl-2.1",
            "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3-or-later",
            "Apache-2.0": "apache-2.0", "MPL-2.0": "mpl-2.0", "BSD-3-Clause": "bsd-3-clause", "AGPL-3.0": "agpl-3",
            "# SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
            'license = "ISC"': "isc", "Licensed under the EPL-2.0": "epl-2.0", "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
            "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "mpl-2.0",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
            "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2.0",
            "a license, and MIT": "", "EPL: 2-0 at home": "", "a simple example, version 2": ""}
    rows = spark.createDataFrame(list(enumerate(want)), "doc_id int, text string")
    got = [r.licenses for r in license_scan.scan_licenses(rows).orderBy("doc_id").collect()]
    found = {t: ",".join(sorted({d.label for d in g.detections} - {"notice"})) for t, g in zip(want, got)}
    assert found == want


def test_quality_rules(docs, texts, spark):
    rng = random.Random(1)
    good = ["\n".join(" ".join(words(rng, 30)) + "." for _ in range(4)) for _ in range(40)]
    bad = ["\n".join(" ".join(w + "$$$ ###" for w in words(rng, 30)) for _ in range(4)) for _ in range(40)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    model = quality_rules.fit_line_model(train, labels)
    kept = {r.doc_id: r.quality.kept for r in quality_rules.quality_rules(train, model).collect()}
    assert all(kept[i] == (i < 40) for i in kept)
    for r in quality_rules.quality_rules(docs, model).collect():
        text = texts[r.doc_id] or ""
        w = text.encode().split()
        uses = defaultdict(list)
        for i in range(len(w) - 2):
            uses[tuple(w[i:i + 3])].append(i)
        repeated = {i + k for places in uses.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        q = r.quality
        assert (q.n_words, q.n_repeat_words, q.n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert q.word_chars == sum(len(x.decode()) for x in w)
        assert q.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert q.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (q.base_failed and q.kept)


def test_language_id(spark):
    said = {"en": "the cat and the dog went with them to that house", "de": "der hund und die katze gehen nicht nach haus",
            "fr": "le chien et la chatte vont dans cette maison avec eux"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(said[lang].split(), k=12)), lang) for i in range(60) for lang in said]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(t, lang) for lang, t in said.items()] + [(None, "und"), ("", "und"), ("12 %% 7", "und")]
    got = language_id.identify_language(spark.createDataFrame(asked, "text string, want string"), model).collect()
    assert all(r.language.lang_pred == r.want and 0 <= r.language.score <= 1 for r in got)


def test_toxicity(spark, monkeypatch):
    """Made-up texts: a few invented slurs among ordinary words."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = words(rng, 60)
        if i % 4 == 0:
            for _ in range(3):
                text[rng.randrange(60)] = "grumpf" + rng.choice(["", "s", "er", "ing"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.where("doc_id < 450").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(df.where("doc_id >= 450"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in got) >= 0.95 * len(got)
    asked = spark.createDataFrame([(None, 1), ("", 2)], "text string, Toxicity_Evidence int")
    blank = toxicity.score_toxicity(asked, model).collect()
    assert 0 <= blank[0].toxicity < 0.5 and blank[0].toxicity == blank[1].toxicity
    assert [r.Toxicity_Evidence for r in blank] == [1, 2]

    monkeypatch.setattr(toxicity, "BLOCK", 600)
    split = toxicity.ToxicityModel(model.tables[0])
    split.curve = model.curve
    assert len(split.bounds) > 3
    again = toxicity.score_toxicity(df.where("doc_id >= 450"), split).collect()
    assert {r.doc_id: r.toxicity for r in again} == pytest.approx({r.doc_id: r.toxicity for r in got}, abs=1e-6)


def test_toxicity_counts_every_letter_sequence_by_itself(spark):
    """Sequences whose numbers are a fixed step apart, with a count of their own each."""
    for step in (1, 131_071, 524_287, 1 << 19):
        rows = spark.range(1, 3001).select((F.col("id") * step).alias("seq"), F.col("id").alias("toxic"), F.lit(0).alias("plain"))
        _, known, seen, *_ = toxicity.ToxicityModel(rows).block(0).orders[0]
        asked = np.arange(6001) * step
        want = np.where((asked > 0) & (asked <= 3000 * step), np.arange(6001) - toxicity.DISCOUNT, 0)
        assert seen[0, known.find(asked)].tolist() == want.tolist()


def test_toxicity_counts_all_texts_but_those_of_the_curve(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CURVE_DOCS", 10)
    own = ["".join(chr(97 + i // 26 ** k % 26) for k in range(5)) for i in range(200)]  # one word for each text
    df = spark.createDataFrame([(i, w, i % 2) for i, w in enumerate(own)], "doc_id long, text string, toxic int")
    _, known, *_ = toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic")).block(0).orders[0]
    assert sum(known.find(toxicity.sequences(w))[4] >= 0 for w in own) == 190


def test_mixing_reaches_targets(spark):
    cells = spark.createDataFrame([(f"s{i % 3}", f"l{i % 2}", f"t{i % 5}", 10 + 7 * i) for i in range(30)],
                                  "source string, lang string, topic string, tokens long")
    cells = cells.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    targets = source_mixing.tempered_targets(cells, 0.3)
    fitted = source_mixing.rake(cells, targets).toPandas()
    for name, table in targets.items():
        want = {r[name]: r.target for r in table.collect()}
        assert fitted.groupby(name)["weight"].sum().to_dict() == pytest.approx(want, abs=1e-3)


def test_mixing_keeps_rows_by_probability(docs, texts):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and max(r.mixing.probability for r in rows) == 1
    assert all(0 < r.mixing.probability <= 1 for r in rows)
    assert all(r.mixing.tokens == len((texts[r.doc_id] or "").encode().split()) for r in rows)


def test_mixing_keeps_its_share_beside_a_tiny_cell(spark):
    rows = [(i, "la " * 50, "en" if i % 4 else "de", f"s{i % 3}") for i in range(400)] + [(400, "mi nu", "xx", "s0")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for keep in (0.8, 0.95):
        got = [(r.lang, r.mixing.tokens, r.mixing.probability) for r in source_mixing.mix_sources(df, keep=keep).collect()]
        share = sum(n * p for _, n, p in got) / sum(n for _, n, _ in got)
        assert share >= keep - 1e-6
        assert all(p == 1 for lang, _, p in got if lang == "xx")


def test_mixing_drops_what_the_targets_leave_out(spark):
    rows = [(i, "la " * 50, f"l{i % 2}", f"s{i % 4}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate long")
    shares = {"source": [("s0", 0.25), ("s1", 0.75), ("s2", 0.0)], "lang": [("l0", 0.25), ("l1", 0.75)], "topic": [("prose", 1.0)]}
    targets = {n: spark.createDataFrame(rows, f"{n} string, target double") for n, rows in shares.items()}
    for keep, rare in ((0.1, 1 / 3), (0.5, 1.0)):
        got = source_mixing.mix_sources(df, targets, keep=keep).collect()
        assert all(r.rate == r.doc_id for r in got)
        chance = {r.source: r.mixing.probability for r in got}
        assert chance == pytest.approx({"s0": rare, "s1": 1.0, "s2": 0.0, "s3": 0.0}, abs=1e-3)
        assert not any(r.mixing.kept for r in got if r.source in ("s2", "s3"))


def test_line_labels_change_within_a_text():
    rng = np.random.default_rng(2)
    good, bad = (np.column_stack([np.ones(64), rng.normal(at, 0.2, (64, quality_rules.FEATURES - 1))]) for at in (0, 1))
    model = quality_rules.train([x[i:i + 32] for x in (good, bad) for i in (0, 32)], [0, 0, 1, 1])
    mixed = np.vstack((good[:10], bad[:6], good[10:20]))
    assert quality_rules.viterbi(model, mixed).tolist() == [0] * 10 + [1] * 6 + [0] * 10
    # the likeliest of all sequences, by trying each
    part, best = mixed[7:13], None
    for code in range(1 << len(part)):
        states = [code >> k & 1 for k in range(len(part))]
        score = sum(x @ model.weights for x, s in zip(part, states) if s) + sum(
            model.steps[a, b] for a, b in zip(states, states[1:]))
        best = max(best or (score, states), (score, states))
    assert quality_rules.viterbi(model, part).tolist() == best[1]


def test_training_lines_come_from_the_whole_text():
    text = "\n".join(f"{'la ' * 5}{k}" for k in range(32 * 50)) + "\n" + "## $$ %% &&\n" * 320
    drawn = quality_rules.drawn_sequences(text.encode(), 20)
    assert len(drawn) == 20 and 0 < sum(x[0, 1] > 0 for x in drawn) < 20
    assert len(quality_rules.drawn_sequences(text.encode(), 100)) == 60


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest_neighbours.nearest_neighbours(none, F.lit(True)).collect() == []


@pytest.mark.parametrize("name", ["near", "spans", "pack", "shards", "licenses", "mixing", "languages"])
def test_empty_table(docs, name):
    none = docs.where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run = {"near": near_duplicates.near_duplicates, "spans": repeated_spans.remove_repeats,
           "pack": lambda d: packing.pack(d, path), "shards": lambda d: sharding.assign_shards(d, [1.0, 1.0]),
           "licenses": license_scan.scan_licenses, "mixing": source_mixing.mix_sources,
           "languages": lambda d: language_id.identify_language(d, language_id.fit_languages(d))}[name]
    assert run(none).collect() == []


def test_checksum_of_kept_words(docs, texts):
    row = repeated_spans.remove_repeats(docs).where(F.col("doc_id") == 0).first()
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(texts[0].encode()).hexdigest()


def test_near_duplicates_broadcast_no_table(spark):
    # made-up texts: two near copies and one other
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "another text of a few words")],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_leave_few_shuffle_files(spark):
    # made-up texts: near copies of one text
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words[:60 - i])) for i in range(4)], "doc_id long, text string")
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {int(n) for n in re.findall(r"/shuffle_(\d+)_", files.getAllFiles().mkString("\n"))}

    spark.range(9).repartition(2).count()
    before = max(shuffles())
    near_duplicates.near_duplicates(docs)
    spark.range(9).repartition(2).count()
    made = max(shuffles()) - before
    for _ in range(50):  # they are deleted in the background
        left = [n for n in shuffles() if n > before]
        if 4 * len(left) < made:
            break
        time.sleep(0.2)
    assert 4 * len(left) < made, (len(left), made)
