"""Operators on whole corpora, against brute-force versions on small made-up rows."""

import json
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from dupsift.llm import attention_model, language_model, sharding
from dupsift.llm.decontamination import find_contamination, longest_overlap, remove_contaminated
from dupsift.llm.mixing import mix_sources
from dupsift.llm.repeated_spans import multikey_order, remove_repeated_spans
from dupsift.llm.tool_calls import format_tool_calls
from dupsift.llm.word_hashes import WordHasher, word_bounds


def prose(pick, n, vocabulary=5000):
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def test_repeated_spans_equal_brute_force(documents):
    pick = random.Random(2)
    passages = [prose(pick, n) for n in (90, 100, 150, 400)]
    texts = [None, "", "short", "é" * 600, "ab" * 450, "x" * 399, "x" * 400, "y" * 401]
    for _ in range(25):
        parts = [prose(pick, pick.randrange(0, 60)) for _ in range(3)]
        text = parts[0] + pick.choice(passages) + parts[1] + pick.choice(passages)[pick.randrange(200) :] + parts[2]
        texts.append(text)
    edited = list(texts[-1])
    edited[700] = "#"
    texts += ["".join(edited), texts[-1], texts[-1]]
    starts = Counter(d[i : i + 400] for t in texts for d in [(t or "").encode()] for i in range(len(d) - 399))
    docs = documents([(i % 30, t) for i, t in enumerate(texts)]).selectExpr("*", "1 AS id", "'x' AS hash")
    found = Counter(map(tuple, remove_repeated_spans(docs).collect()))
    expected = Counter()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for j in range(len(data) - 399):
            if starts[data[j : j + 400]] > 1:
                gone[j + 1 : j + 401] = True
        kept = bytes(b for b, g in zip(data, gone[1:], strict=False) if not g)
        expected[(i % 30, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept)] += 1
    assert {(bytes(r[4]), *r[:4]): n for r, n in found.items()} == {(r[4], *r[:4]): n for r, n in expected.items()}


def test_multikey_order_sorts_by_all_tokens():
    pick = np.random.default_rng(0)
    tokens = [pick.integers(0, 4, 500) for _ in range(3)]
    order = multikey_order(tokens)
    assert sorted(zip(*tokens, strict=True)) == list(zip(*(t[order] for t in tokens), strict=True))


def test_leaks_are_found_with_replaced_words(spark, documents):
    pick = random.Random(4)
    items = [prose(pick, n) for n in (40, 25, 14, 12, 3)]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (1, items[1])], "item_id long, text string")
    changed = items[0].upper().split()
    changed[7], changed[20], changed[33] = "other", "words", "here"
    texts = {
        1: prose(pick, 200), 2: f"{prose(pick, 50)}\n{items[0]} {prose(pick, 70)}", 3: prose(pick, 300) + "\t" + " ".join(changed),
        4: items[1], 5: f"{items[2]} x {items[1]}", 6: None, 7: "", 8: " ".join(items[0].split()[:8]) + " " + prose(pick, 40), 9: items[3],
    }
    docs = documents(list(texts.items()) * 2)
    found = {(r["doc"], r["item"]): (r["start"], r["end"], r["agreeing"]) for r in find_contamination(docs, bench).collect()}
    assert found == {(2, 0): (50, 90, 40), (3, 0): (300, 340, 37), (4, 1): (0, 25, 25), (5, 1): (15, 40, 25), (5, 2): (0, 14, 14)}
    kept = remove_contaminated(docs, bench)
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 2, 6: 2, 7: 2, 8: 2, 9: 2}
    assert find_contamination(docs.limit(0), bench).count() == find_contamination(docs, bench.limit(0)).count() == 0


def test_leaks_count_words_beyond_replaced_ones(spark, documents):
    pick = random.Random(7)
    item = prose(pick, 15)
    # Made-up copies: one word replaced near an end, or three spread out; 80% or more stay equal.
    places = {1: [2], 2: [12], 3: [0, 2, 14]}
    copies = {i: " ".join("new" if k in at else w for k, w in enumerate(item.split())) for i, at in places.items()}
    docs = documents([(i, f"{prose(pick, 30)} {c} {prose(pick, 30)}") for i, c in copies.items()])
    found = find_contamination(docs, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert {(r["doc"], r["start"], r["end"], r["agreeing"]) for r in found.collect()} == {(1, 30, 45, 14), (2, 30, 45, 14), (3, 30, 45, 12)}


def test_longest_overlap_equals_brute_force():
    pick = np.random.default_rng(3)
    for _ in range(200):
        doc, item, shift = pick.integers(0, 5, 30), pick.integers(0, 5, 20), int(pick.integers(-10, 20))
        item = np.where(pick.random(20) < 0.7, doc.take(np.arange(20) + shift, mode="wrap"), item)
        same = [0 <= i - shift < 20 and doc[i] == item[i - shift] for i in range(30)]
        low, high = max(0, shift), min(30, 20 + shift)
        enough = [(b - a, sum(same[a:b])) for a in range(low, high) for b in range(a, high + 1) if 5 * sum(same[a:b]) >= 4 * (b - a)]
        start, end, agreeing = longest_overlap(doc, item, shift)
        assert (end - start, agreeing) == max(enough) and sum(same[start:end]) == agreeing


def small_tree(ids=90):
    """Ids in classes of one, then ten ids in each of a few classes, then the end."""
    classes = np.r_[np.arange(40), 40 + np.arange(ids - 41) // 10, attention_model.CLASSES - 1]
    return attention_model.grow_tree(classes, 1 + np.arange(ids)[::-1] ** 2)


def small_model(pick, ids=90):
    model = attention_model.start(np.full(attention_model.CLASSES, 1 / attention_model.CLASSES), ids)
    return attention_model.Model(model.flat.astype(float), model.rows + pick.normal(0, 0.1, model.rows.shape))


def test_attention_gradient_matches_differences():
    pick = np.random.default_rng(1)
    tree, model = small_tree(), small_model(pick)
    # The number after the last id stands for nothing.
    windows = pick.integers(0, 91, (3, attention_model.WINDOW + 1))
    _, flat, used, rows, uses = attention_model.gradient(model, tree, windows)
    dense = np.zeros_like(model.rows)
    dense[used] = rows
    assert uses.sum() >= windows[:, :-1].size
    for part, gradient in enumerate((flat, dense.ravel())):
        for i in pick.integers(0, gradient.size, 60):
            losses = []
            for step in (1e-5, -1e-5):
                moved = [v.copy() for v in model]
                moved[part].reshape(-1)[i] += step
                losses.append(attention_model.gradient(attention_model.Model(*moved), tree, windows)[0])
            slope = (losses[0] - losses[1]) / 2e-5
            assert abs(slope - gradient[i]) < 1e-5 + 1e-3 * abs(slope)


def test_probabilities_of_all_next_ids_sum_to_one():
    pick = np.random.default_rng(4)
    tree, model = small_tree(), small_model(pick)
    before = pick.integers(0, 89, 20)
    # One text for each id that could come next; the end follows it.
    texts = np.concatenate([[*before, i, 89] for i in range(89)])
    bounds = np.arange(90) * 22
    by_class, inside, _ = attention_model.score(model, tree, texts, bounds, np.ones(attention_model.CLASSES))
    ended, _, _ = attention_model.score(model, tree, np.r_[before, 89], np.array([0, 21]), np.ones(attention_model.CLASSES))
    unused = np.setdiff1d(np.arange(attention_model.CLASSES), tree.classes)
    total = np.exp((by_class + inside)[20::22]).sum() + np.exp(ended[-1])
    assert len(unused) and 0.5 < total < 1
    for c in np.unique(tree.classes[:89]):
        assert math.isclose(np.exp(inside[20::22][tree.classes[:89] == c]).sum(), 1, rel_tol=1e-5)


def test_scores_see_each_token_once_and_only_the_past():
    pick = np.random.default_rng(2)
    tree, model = small_tree(), small_model(pick)
    first, second = (np.r_[pick.integers(0, 89, n), 89] for n in (100, 7))
    score = lambda ids, bounds: np.stack(attention_model.score(model, tree, ids, np.array(bounds), np.linspace(0, 1, attention_model.CLASSES)))
    alone = score(first, [0, 101])
    assert (alone[2] < 0).all()
    assert np.allclose(score(np.r_[second, first], [0, 8, 109])[:, 8:], alone, atol=1e-5)
    changed = first.copy()
    changed[60] = (changed[60] + 1) % 89
    assert np.allclose(score(changed, [0, 101])[:, :60], alone[:, :60], atol=1e-5)


def test_share_of_the_text_before_each_word():
    # Texts: "a b a a", none, "b", "b b".
    shares = language_model.earlier_in_text(np.array([0, 1, 0, 0, 1, 1, 1]), np.array([0, 4, 4, 5, 7]))
    assert np.allclose(shares, [0, 0, 1 / 2, 2 / 3, 0, 0, 1])
    assert not len(language_model.earlier_in_text(np.zeros(0, np.int64), np.array([0, 0])))


def test_training_reads_whole_texts_each_on_its_own(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    texts = ["one two three " * 700, "", None, "four", "five six " * 16]
    docs = documents(enumerate(texts)).select(F.col("doc_id").cast("bigint").alias("key"), "text").coalesce(1)
    rows = language_model.read_texts(docs, path).orderBy("key").collect()
    streams = [np.frombuffer(r["ids"], np.int32) for r in rows]
    end = max(s.max() for s in streams)
    ids = [language_model.encode_words(path, (t or "").encode().split())[0] for t in texts]
    assert [s.tolist() for s in streams] == [[*i, end] for i in ids]
    counted = Counter({w["word"]: w["n"] for r in rows for w in r["words"]})
    assert counted == Counter(w for t in texts for w in (t or "").split())
    windows = language_model.cut_windows(np.concatenate(streams), np.r_[0, np.cumsum([len(s) for s in streams])], end)
    told = windows[:, 1:][windows[:, 1:] <= end]
    assert told.tolist() == np.concatenate(streams).tolist()
    # Nothing follows an end within a window but filling.
    ended = np.cumsum(windows[:, 1:] == end, axis=1)[:, :-1] > 0
    assert (windows[:, 2:][ended] == end + 1).all()


def test_word_hashes_of_long_texts_need_little_memory():
    # Made-up words, one of them longer than the stretches that are hashed at once.
    words = [f"w{i * i}" for i in range(300_000)] + ["x" * 500_000, "w4"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, _ = word_bounds(data, np.array([0, len(data)]))
    hasher = WordHasher(lower=True)
    tracemalloc.start()
    hashes = hasher(data, starts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(data)
    assert len(np.unique(hashes)) == len(words) - 1 and hashes[-1] == hashes[2]


def test_ids_of_a_word_do_not_depend_on_its_neighbours():
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    # Wide and no-break spaces do not part words.
    words = [w.encode() for w in ("a\u3000", "\u3000", "\u3000b", "\xa0", "\xa0\xa0c", "plain", "don't", "\x1c", "x\x85")]
    ids, begins = language_model.encode_words(path, words)
    alone = [language_model.encode_words(path, [w])[0].tolist() for w in words]
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == alone
    keys = language_model.word_keys(np.r_[ids, ids], np.r_[begins[:-1], begins[:-1] + len(ids)])
    assert len(np.unique(keys)) == len(words) and (keys[: len(words)] == keys[len(words) :]).all()


def test_long_groups_train_in_runs(monkeypatch):
    monkeypatch.setattr(language_model, "MOST_BYTES", 8)
    batch = pa.RecordBatch.from_arrays([pa.array([0, 0, 0, 1, 1]), pa.array([b"aaaa", b"bbbb", b"cccc", b"d" * 12, b"eeee"])], ["group", "ids"])
    assert list(language_model._runs([batch])) == [[b"aaaa", b"bbbb"], [b"cccc"], [b"d" * 12], [b"eeee"]]


def test_language_model_scores(documents, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 40)
    pick = random.Random(6)
    texts = {i: " ".join(pick.choice(["red fish", "blue bird", "old tree"]) + f" x{pick.randrange(40)}" for _ in range(60)) for i in range(300)}
    texts |= {300: None, 301: "", 302: "RED Fish\tÜnseen", 303: "red " * 5000}
    docs = documents(texts.items())
    rows = {r["id"]: r for r in language_model.score_documents(docs).collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    tokens = {i: [*("".join(c.lower() if c.isascii() else c for c in t or "").split()), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert rows[i]["held_out"] == (i in held_out)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
    # However the table is split, the scores stay.
    again = {r["id"]: r["score"] for r in language_model.score_documents(docs.repartition(7)).collect()}
    assert all(math.isclose(again[i], rows[i]["score"], rel_tol=1e-4) for i in texts)
    usual = [i for i in held_out if i < 300]
    assert sum(rows[i]["score"] for i in usual) > sum(rows[i]["base_score"] for i in usual)


def test_shards_follow_weights_and_grow_into_the_new_one_only(spark, documents):
    docs = documents([(i, None if i % 9 == 0 else "é" * (i % 5)) for i in range(20000)] + [(None, "a"), (5, "b"), (5, "b")])
    docs = docs.withColumnRenamed("lang", "Shard")
    placed = sharding.assign_shards(docs, sharding.even_layout(10))
    rows = sharding.number_slots(placed, ["doc_id", "text_crc32"], 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 10)
        text = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 10 and all(abs(len(s) - 2000) < 250 for s in slots.values())
    assert abs(sum(r["grown_shard"] == 10 for r in rows) - 20000 / 11) < 250

    layout = [sharding.Shard(0, "a", "a1"), sharding.Shard(1, "a", "a1", 3.0), sharding.Shard(2, "b", "b1"), sharding.Shard(3, "b", "b2")]
    heavier = [*layout[:3], sharding.Shard(3, "b", "b2", 2.0)]
    moves = docs.select(sharding.shard_of(docs["doc_id"], layout).alias("a"), sharding.shard_of(docs["doc_id"], heavier).alias("b")).collect()
    assert {(m["a"], m["b"]) for m in moves if m["a"] != m["b"]} <= {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}
    assert abs(sum(m["a"] == 1 for m in moves) - 10000) < 400


def test_thousands_of_shards_equal_a_plain_descent(spark):
    layout = sharding.even_layout(2000)
    keys = spark.range(3000)
    names = sorted({s.region for s in layout} | {f"{s.region}/{s.rack}" for s in layout} | {f"{s.region}/{s.rack}/{s.number}" for s in layout})
    some = list(range(0, 3000, 300))
    hashed = keys.where(F.col("id").isin(some)).select("id", F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.xxhash64("id", F.lit(n)) for n in names])).alias("h"))
    expected = {}
    for row in hashed.collect():
        draw = lambda name, weight, h=row["h"]: -math.log(((h[name] % (1 << 64) >> 11) + 1) / (1 << 53)) / weight
        region = min({s.region for s in layout}, key=lambda r: draw(r, 8))
        rack = min({s.rack for s in layout if s.region == region}, key=lambda k: draw(f"{region}/{k}", 4))
        expected[row["id"]] = min((s.number for s in layout if s.rack == rack), key=lambda n: draw(f"{region}/{rack}/{n}", 1))
    found = dict(keys.select("id", sharding.shard_of(F.col("id"), layout)).collect())
    assert {i: found[i] for i in some} == expected
    assert len(set(found.values())) > 1400


def test_mix_repeats_small_sources_within_the_limit(documents):
    from pyspark.sql import functions as F

    docs = documents([(i, "a b c" if i % 50 else None) for i in range(9000)]).withColumn(
        "source", F.when(F.col("doc_id") < 6000, "big").when(F.col("doc_id") < 8000, "mid").when(F.col("doc_id") < 8999, F.lit(None))
        .otherwise("none")
    ).withColumn("Epoch", F.lit("mine"))
    docs = docs.withColumn("text", F.when(F.col("source") == "none", F.lit(None)).otherwise(F.col("text")))
    rows = mix_sources(docs, max_repeats=2.0, block_tokens=2000).collect()
    copies, blocks = Counter(r["source"] for r in rows), defaultdict(Counter)
    assert {r["doc_id"] for r in rows} == set(range(9000))
    assert copies["big"] == 6000 and copies["none"] == 1
    assert 1.9 * 999 < copies[None] <= 2 * 999 and 2000 < copies["mid"] < 2 * 2000
    weights = {r["source"]: r["weight"] for r in rows}
    assert math.isclose(sum(weights.values()), 1.0, rel_tol=1e-9)
    for r in rows:
        blocks[r["block"]][r["source"]] += r["n_tokens"]
    for block in blocks.values():
        assert abs(block["big"] / block.total() - weights["big"]) < 0.12
    flat = mix_sources(docs, target_entropy=math.log(3)).groupBy("source").agg(F.max("weight")).collect()
    assert all(abs(w - 1 / 3) < 0.01 for s, w in flat if s != "none")
    assert mix_sources(docs.limit(0), max_repeats=2.0).count() == 0


def test_passes_of_a_document_lie_apart_in_its_shard(spark, documents):
    docs = documents((i, f"text number {i}") for i in range(4000)).withColumn("source", F.when(F.col("doc_id") % 4 == 0, "rare").otherwise("web"))
    rows = corpus_pipeline.sharding(spark, corpus_pipeline.source_mixing(spark, docs, ""), "").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["doc_id"], r["shard"]].append(r["slot"])
    repeated = [sorted(s) for s in slots.values() if len(s) > 1]
    assert len(slots) == 4000 and len(repeated) > 500
    assert sum(b - a == 1 for a, b, *_ in repeated) < len(repeated) / 10


def test_tool_calls_are_ordered_checked_and_written(spark):
    # Made-up calls: a chain, a cycle, bad arguments, a repeated id and a stray result.
    calls = spark.createDataFrame(
        [
            (1, 3, "a", "b", "add", '{"y": 2, "x": 1}'), (1, 5, "b", None, "add", '{"x":1,"y":2}'), (1, 6, "c", "a", "add", '{"x":"1","y":2}'),
            (1, 6, "c", "a", "add", '{"x":"1","y":2}'), (2, 1, "a", "b", "add", '{"x":1,"y":1}'), (2, 2, "b", "a", "add", '{"x":1,"y":1}'),
            (3, 1, "a", "gone", "add", "not json"), (3, 2, "d", None, "none", "{}"), (3, 3, "e", None, "add", '{"x":1}'), (None, 1, "a", None, "add", None),
        ],
        "conv_id long, turn long, call_id string, after_id string, tool string, arguments string",
    )
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "é"), (1, "c", None), (4, "z", "?"), (2, "a", "1")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", {"x": "BIGINT", "y": "BIGINT"}, ["x", "y"])], "tool string, parameters map<string,string>, required array<string>")
    rows = format_tool_calls(calls, results, tools).collect()
    problems = {(r["conv_id"], r["call_id"]): r["problem"] for r in rows}
    assert problems == {
        (1, "a"): None, (1, "b"): None, (1, "c"): "wrong argument type", (2, "a"): "circular dependency", (2, "b"): "circular dependency",
        (3, "a"): "arguments are not a JSON object", (3, "d"): "unknown tool", (3, "e"): "missing argument", (4, "z"): "no such call",
        (None, "a"): "arguments are not a JSON object",
    }
    first = sorted((r for r in rows if r["conv_id"] == 1), key=lambda r: (r["ready_turn"], r["depth"], r["kind"]))
    assert [(r["call_id"], r["kind"]) for r in first] == [("b", 0), ("b", 1), ("a", 0), ("a", 1), ("c", 0), ("c", 1)]
    assert first[2]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","role":"assistant"}'
    assert first[1]["json"] == '{"content":"é","id":"b","role":"tool"}'
    assert first[4]["repeats"] == 2
    assert format_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_odd_arguments_and_repeated_tools_lose_nothing(spark):
    # Made-up calls whose arguments are not plain objects, and a tool that is listed three times.
    arguments = ['{"x":1,"x":2}', "broken {", None, '{"x":1.0,"y":2}', '{"x":1,"y":2.5}', '{"x":1.5,"y":1}', "[1]", '{"x":null,"y":1}']
    calls = spark.createDataFrame([(1, i, f"c{i}", None, "f", a) for i, a in enumerate(arguments)], "conv_id long, turn long, call_id string, after_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, f"c{i}", None if i % 2 else "") for i in range(len(arguments))], "conv_id long, call_id string, content string")
    tool = ("f", {"x": "BIGINT", "y": "DOUBLE"}, ["x"])
    tools = spark.createDataFrame([tool, tool, ("f", {"z": "STRING"}, ["z"])], "tool string, parameters map<string,string>, required array<string>")
    linked = format_tool_calls(calls, results, tools)
    assert "ShuffledHashJoin" in linked._jdf.queryExecution().executedPlan().toString()
    rows = linked.collect()
    assert len(rows) == 2 * len(arguments)
    told = {r["call_id"]: (json.loads(r["json"])["arguments"], r["problem"]) for r in rows if r["kind"] == 0}
    no_object = "arguments are not a JSON object"
    assert told == {
        "c0": (arguments[0], no_object), "c1": (arguments[1], no_object), "c2": (None, no_object), "c3": ({"x": 1, "y": 2}, None),
        "c4": ({"x": 1, "y": 2.5}, None), "c5": ({"x": 1.5, "y": 1}, "wrong argument type"), "c6": ([1], no_object),
        "c7": ({"x": None, "y": 1}, "wrong argument type"),
    }
    assert {r["call_id"]: json.loads(r["json"])["content"] for r in rows if r["kind"] == 1} == {f"c{i}": None if i % 2 else "" for i in range(len(arguments))}


def test_calls_that_share_an_id_are_all_kept(spark):
    # Made-up log: one id used for two calls, a third call that uses the second, and rows without ids.
    calls = spark.createDataFrame(
        [
            (1, 1, "call_1", None, "add", '{"x":1}'), (1, 3, "call_1", None, "add", '{"x":2}'), (1, 3, "call_1", None, "add", '{"x":2}'),
            (1, 5, "b", "call_1", "add", '{"x":3}'), (1, 7, None, None, "add", '{"x":4}'), (1, 7, None, None, "add", '{"x":4}'),
        ],
        "conv_id long, turn long, call_id string, after_id string, tool string, arguments string",
    )
    results = spark.createDataFrame(
        [(1, 2, "call_1", "z"), (1, 4, "call_1", "a"), (1, 6, "b", "c"), (None, 8, "b", "d"), (None, 8, "b", "d")],
        "conv_id long, turn long, call_id string, content string",
    )
    tools = spark.createDataFrame([("add", {"x": "BIGINT"}, ["x"])], "tool string, parameters map<string,string>, required array<string>")
    rows = format_tool_calls(calls, results, tools).collect()
    told = Counter((r["call_id"], r["nth"], r["kind"], (json.loads(r["json"]).get("arguments") or json.loads(r["json"])).get("x"), json.loads(r["json"]).get("content"), r["problem"], r["repeats"]) for r in rows)
    assert told == {
        ("call_1", 1, 0, 1, None, None, 1): 1, ("call_1", 1, 1, None, "z", None, 1): 1, ("call_1", 2, 0, 2, None, None, 2): 1,
        ("call_1", 2, 1, None, "a", None, 1): 1, ("b", 1, 0, 3, None, None, 1): 1, ("b", 1, 1, None, "c", None, 1): 1,
        (None, None, 0, 4, None, "no result", 1): 2, ("b", None, 1, None, "d", "no such call", 1): 2,
    }
    assert {r["depth"] for r in rows if r["call_id"] == "b" and r["nth"]} == {1}
