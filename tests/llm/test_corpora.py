"""Operators that compare texts with each other, against brute force on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tokenferry.llm import contamination, cotraining, hidden_markov, repeats, sharding, simhash
from tokenferry.llm.suffix_sort import suffix_order

CHANCE = random.Random(5)
VOCABULARY = ["".join(CHANCE.choice("abcdeé") for _ in range(CHANCE.randint(2, 7))) for _ in range(400)]


def sentence(n):
    return " ".join(CHANCE.choice(VOCABULARY) for _ in range(n))


def test_suffix_order():
    for _ in range(3000):
        text = bytes(CHANCE.choice(b"abc"[: CHANCE.randint(1, 3)]) for _ in range(CHANCE.randint(0, 25)))
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_are_removed(frame, odd_texts, no_texts, monkeypatch):
    shared = [sentence(60) for _ in range(3)]
    texts = [sentence(CHANCE.randint(1, 60)) + CHANCE.choice(["", *shared]) + sentence(30) for _ in range(40)]
    texts += [texts[0], "ab" * 300, "", shared[0][:150], shared[1] + "x"]
    data = [t.encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    for crowded in (repeats.CROWDED, 1):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        for r in repeats.remove_repeats(frame(texts)).collect():
            text = data[r.doc_id]
            gone = {i + k for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for k in range(200)}
            assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert repeats.remove_repeats(odd_texts).count() == odd_texts.count()
    assert repeats.remove_repeats(no_texts).count() == 0


def test_cuts_leave_other_characters_alone(frame):
    # Made-up texts with replacement characters; é and ĩ end in the same byte, è and ê begin with the same one.
    shared = sentence(80)
    texts = ["caf\ufffd " + sentence(9), "x\ufffdy é" + shared + "è z", "ĩ" + shared + "ê"]
    assert {r.doc_id: r.text for r in repeats.without_repeats(frame(texts)).collect()} == {0: texts[0], 1: "x\ufffdy  z", 2: ""}


def test_many_near_copies_give_few_spans(spark):
    """Made-up copies that differ in a few words, more than are sorted together."""
    rng = random.Random(4)
    words = [f"w{rng.randrange(900)}" for _ in range(450)]
    texts = []
    for i in range(repeats.CROWDED + 100):
        copy = list(words)
        for at in rng.sample(range(450), 4):
            copy[at] = f"own{i}x{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("a.b", F.lit(1))
    spans = repeats.repeated_spans(docs.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("t"), F.col("text").cast("binary").alias("text")))
    assert spans.agg(F.max(F.size("spans"))).first()[0] < 80
    expected = repeated_by_hand(texts)
    assert {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()} == dict(enumerate(expected))


def repeated_by_hand(texts):
    starts = Counter(t[i : i + repeats.WINDOW] for t in texts for i in range(len(t) - repeats.WINDOW + 1))
    kept = []
    for t in texts:
        gone = set()
        for i in range(len(t) - repeats.WINDOW + 1):
            if starts[t[i : i + repeats.WINDOW]] > 1:
                gone.update(range(i, i + repeats.WINDOW))
        kept.append("".join(c for i, c in enumerate(t) if i not in gone))
    return kept


def test_repeats_across_chunks_of_a_long_text(frame):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(repeats.CHUNK + 3000))
    texts = [long, "x" + long[repeats.CHUNK - 500 : repeats.CHUNK + 700], "y"]
    assert {r.doc_id: r.text for r in repeats.without_repeats(frame(texts)).collect()} == dict(enumerate(repeated_by_hand(texts)))


def test_simhash_groups(frame, odd_texts, no_texts):
    texts = [sentence(40) for _ in range(40)]
    texts += [t + " " + sentence(1) for t in texts[:20]] + ["", " ", texts[3]]
    prints = [simhash.fingerprint(t.encode()) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= simhash.MAX_BITS)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(texts)).collect()} == dict(enumerate(group))
    assert simhash.keep_one_each(frame(texts)).count() == len(set(group))
    assert simhash.near_duplicates(odd_texts).count() == odd_texts.count()
    assert simhash.near_duplicates(no_texts).count() == 0


def test_grid_points_are_not_sent_to_every_task(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    simhash.links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_test_passages_are_found(spark, frame, odd_texts, no_texts):
    tests = [sentence(30), sentence(30), "Éa ñ", "", None]
    bench = spark.createDataFrame(list(enumerate(tests)), "item_id long, text string")
    words = tests[0].split()
    texts = [" ".join(words[2:20]).upper().replace("É", "é"), "... " + " ".join(words[:12]), " ".join(words[5:18]) + " " + sentence(300), "- éa Éa ñ!", ""]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination.decontaminate(frame(texts), bench).collect()}
    assert found == {0: (18, 18, ["0"], True), 1: (12, 0, [], False), 2: (313, 13, ["0"], False), 3: (3, 2, ["2"], True), 4: (0, 0, [], False)}
    odd = contamination.decontaminate(odd_texts, bench).collect()
    assert len(odd) == odd_texts.count() and [r.doc_id for r in odd if r.n_hit] == [5]
    assert contamination.decontaminate(no_texts, bench).count() == 0
    assert contamination.decontaminate(frame(texts), bench.limit(0)).where("contaminated").count() == 0


def test_passages_with_greek_capitals_are_found(spark, frame):
    passage = "Κ.Σ. ΟΔΟΣ:Σ Σ'ΑΣ"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [r.n_hit for r in contamination.decontaminate(frame([passage]), bench).collect()] == [6]


def test_scores_are_probabilities(frame, odd_texts, no_texts):
    french, english = VOCABULARY[:200], VOCABULARY[200:]
    texts = [" ".join(CHANCE.choice(words) for _ in range(80)) for words in (french, english) for _ in range(60)]
    rows = hidden_markov.score_texts(frame(texts)).collect()
    counts = Counter(w for r in rows if not r.held_out for w in [*texts[r.doc_id].split(), ""])
    total = sum(counts.values()) + len(counts) + 1
    for r in rows:
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in [*texts[r.doc_id].split(), ""]), rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)  # the states tell the two kinds apart
    assert hidden_markov.score_texts(odd_texts).count() == odd_texts.count()
    assert hidden_markov.score_texts(no_texts).count() == 0


def test_training_follows_whole_texts(monkeypatch):
    monkeypatch.setattr(hidden_markov, "STRETCH", 7)
    monkeypatch.setattr(hidden_markov, "SIDE_BY_SIDE", 5)
    rng = np.random.default_rng(3)
    model = hidden_markov.first_model(20)
    texts = [rng.integers(0, 20, n).astype(np.uint16) for n in (1, 6, 7, 8, 14, 15, 40, 61, 3)]
    starts, steps, emitted, scores = np.zeros(8), np.zeros((8, 8)), np.zeros((20, 8)), []
    for x in texts:
        forward, later = [model.start * model.emit[x[0]]], [np.ones(8)]
        for symbol in x[1:]:
            forward.append(forward[-1] @ model.step * model.emit[symbol])
        for symbol in x[:0:-1]:
            later.insert(0, model.step @ (model.emit[symbol] * later[0]))
        whole = forward[-1].sum()
        scores.append(np.log10(whole))
        starts += forward[0] * later[0] / whole
        for t, symbol in enumerate(x):
            emitted[symbol] += forward[t] * later[t] / whole
            if t:
                steps += np.outer(forward[t - 1], model.emit[symbol] * later[t]) * model.step / whole
    expected = np.concatenate([starts, steps.ravel(), emitted.ravel()])
    assert np.allclose(hidden_markov.expected_counts(model, texts), expected, rtol=1e-3, atol=1e-4)
    assert np.allclose(hidden_markov.likelihoods(model, texts), scores)


def test_shards_are_even(frame, odd_texts, no_texts):
    texts = [sentence(CHANCE.randint(1, 40)) for _ in range(3000)] + ["copied text " * 9] * 1500
    rows = sharding.assign_shards(frame(texts)).collect()
    assert len(rows) == len(texts)
    sizes, slots = Counter(), {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + 1
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == sharding.SHARDS and max(sizes.values()) < 1.06 * min(sizes.values())
    assert sharding.assign_shards(odd_texts).count() == odd_texts.count()
    assert sharding.assign_shards(no_texts).count() == 0


def test_texts_that_share_an_id_or_have_none_stay_apart(spark, odd_texts):
    # Made-up texts; the last one of each id is junk, holds a test passage and ends like the one before.
    passage, tail = sentence(30), sentence(60)
    made = [(i, t) for i in (None, 9) for t in (sentence(50), sentence(50) + tail, passage + " %% %% " + sentence(20) + tail)]
    docs = odd_texts.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    before = Counter((r.doc_id, r.text) for r in docs.collect())
    junk = {made[2], made[5]}

    def left(found):
        return Counter((r.doc_id, r.text) for r in found.collect())

    clean = Counter({row: n for row, n in before.items() if row not in junk})
    assert left(contamination.clean_documents(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))) == clean
    learnt = [(i, sentence(50) + " %%" * (i % 2)) for i in range(100, 400)]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i, _ in learnt], "doc_id long, good boolean")
    judged = left(cotraining.accepted_documents(docs.union(spark.createDataFrame(learnt, docs.schema)), labels))
    assert all(judged[row] == (row not in junk) for row in made)
    # Of the odd rows, those without words are copies of each other, as are the two of id 4.
    assert left(simhash.keep_one_each(docs)) == Counter({row: 1 for row in before if row[0] not in (2, 3)})
    cut = left(repeats.without_repeats(docs))
    assert cut.total() == before.total() and cut[made[0]] == cut[made[3]] == 1
    assert not any(tail in (text or "") for _, text in cut)


def test_classifier_on_labels_kept_aside(spark, frame, odd_texts, no_texts):
    # Made-up junk: every word carries the same symbols, or is said over and over.
    # Made-up slurs: one word out of three, or two forms of one stem, each form rare.
    def text(kind):
        words = sentence(60).split()
        forms = [f"zzstem{ending}" for ending in CHANCE.sample(VOCABULARY, 2)]
        slurs = {2: [CHANCE.choice(["zzslur", "yyslur", "xxslur"])], 3: forms}
        return " ".join({1: [w + "%%" for w in words], 4: [w for w in words[:6] for _ in range(9)]}.get(kind, words + slurs.get(kind, [])))

    # The odd rows have the first ids, so these have labels of both kinds.
    kinds = [0, 1] * 5 + [CHANCE.choice([0, 0, 0, 0, 1, 2, 3, 4]) for _ in range(1390)]
    docs = frame([text(k) for k in kinds])
    labels = spark.createDataFrame([(i, k == 0) for i, k in enumerate(kinds[:1000])], "doc_id long, good boolean")
    unseen = cotraining.classify(docs, labels).where(F.col("doc_id") >= 1000).collect()
    assert sum(r.accepted == (kinds[r.doc_id] == 0) for r in unseen) > 0.95 * len(unseen)
    assert cotraining.classify(odd_texts, labels).where("score between 0 and 1").count() == odd_texts.count()
    # Labels of one kind can't tell documents apart, so all are accepted.
    assert cotraining.classify(odd_texts, labels.where("good")).where("accepted and score is null").count() == odd_texts.count()
    assert cotraining.classify(no_texts, labels).count() == 0
