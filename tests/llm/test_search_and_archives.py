"""Word search, hard negatives and web archives, against brute-force versions on small made-up rows."""

import glob
import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dupsift.llm import hard_negatives, lexical_search, web_archives
from dupsift.llm.hard_negatives import mine_hard_negatives, packed_scores
from dupsift.llm.lexical_search import search
from dupsift.llm.web_archives import read_archives, write_archives

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def searched(docs, items, keep):
    """The definition, document by document."""
    held = {i: Counter(terms_of(t)) for i, t in docs if terms_of(t)}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 50 + 50 * counts.total() * n_docs // n_terms
            score = 0
            for t in set(terms_of(text)) & set(counts):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:keep], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 150])
def test_search_equals_brute_force(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    pick = random.Random(3)
    words = ["Élan", "é", "naïve", "ab", "aB", "b", "a", "x1", "1", "ÀB", "日本", "abab", *[f"w{i}" for i in range(60)]]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", "\n", "-", "--", "\x7f", "_", "\xa0", "'"]) for _ in range(n))
    docs = [(i, text(pick.randrange(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " -- "), (203, docs[0][1]), (204, docs[0][1]), (205, "a" * 5000 + " ab" * 20000), (-7, "b")]
    items = [(i, text(pick.randrange(1, 15))) for i in range(12)] + [(50, None), (51, "!"), (52, "unseen"), (53, "a a a A")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search(documents(docs).repartition(5), asked, keep=10)
    assert sorted(map(tuple, found.collect())) == sorted(searched(docs, items, 10))


def test_search_of_empty_tables_finds_nothing(spark, documents):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    docs = documents([(1, "word")])
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 10**7, 10**9])
def test_packed_scores_are_exact(size):
    pick = np.random.default_rng(size)
    a, c = (pick.integers(-size, size + 1, (n, 7)).astype(float) for n in (4, 11))
    whole = lambda m: [[int(x) for x in row] for row in m]
    expected = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in whole(c)] for p in whole(a)]
    assert packed_scores(a, c).tolist() == expected


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 64])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "_ROWS", 16)
    pick = random.Random(5)
    rows = [(i, [pick.choice([-0.5, 0.1, 0.25, 0.3, 0.7]) for _ in range(4)], pick.randrange(3)) for i in range(120)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(200, 230)]
    odd = [(300, None, 1), (301, [0.1, None, 0.2, 0.3], 1), (302, [0.1, float("nan"), 0.2, 0.3], 1), (303, [float("inf")] * 4, 0), (304, [1.0] * 4, None), (None, [1.0] * 4, 1)]
    rows += [(305, [], 2), (306, [0.5], 9)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>, label int").repartition(4)
    found = mine_hard_negatives(table, table.where("id % 10 = 0"))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (4 - len(v)) for i, v, _ in rows}
    expected = []
    for i, _, label in rows:
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[i], whole[j], strict=True)), j, other) for j, _, other in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            near = [(k, -n) for n, k, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            expected += [(i, j, rank, k, -p, n) for rank, (k, n) in enumerate(near[:3], 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def pages_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_return_every_page(spark, scratch):
    long = "é" * 80
    rows = [(i, f"http://made-up.example/{i}", f"<p>{i} {'word ' * i}</p>") for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, "http://a b\r\nX: y", long), (103, "u", long), (99, "u", long), (104, "u", "short"), (105, "u", "short")]
    rows += [(106, "u", "\r\n\r\nWARC/1.1\r\n" * 30), (107, "u", "x" * 3_000_000), (None, "u", long), (108, "u", "y" * 100), (109, "u", "y" * 100), (110, "u", "z" * 99), (111, "u", "z" * 99)]
    write_archives(pages_table(spark, rows).repartition(3), f"{scratch}/out")
    found = read_archives(spark, f"{scratch}/out").collect()
    held = defaultdict(list)
    for i, _, html in rows:
        if i is not None:
            held[html or ""].append(i)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = min(held[html or ""])
        again = i is not None and len(data) >= 100 and first != i
        name = f"urn:page:{'' if i is None else i}"
        expected.append((name, "revisit" if again else "response", f"urn:page:{first}" if again else None, f"sha256:{hashlib.sha256(data).hexdigest()}", len(data), None if again else data))
    told = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"], r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(told, key=str) == sorted(expected, key=str)
    # Other programs see ordinary archives: one gzip stream whose text is the records.
    texts = [gzip.open(f).read() for f in glob.glob(f"{scratch}/out/*.warc.gz")]
    assert sum(t.count(b"\r\nWARC-Record-ID: <urn:page:") for t in texts) == len(rows)
    write_archives(pages_table(spark, []), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def damaged(members, pick):
    """Made-up damage: ``(bytes, places of the records that stay whole)``."""
    kept, parts, at = [], [], 0
    for member in members:
        kind = pick.choice(["whole", "whole", "whole", "flipped", "cut", "headless", "noise before"])
        if kind == "flipped":
            spot = pick.randrange(len(member) - 250, len(member) - 8)
            member = member[:spot] + bytes([member[spot] ^ 0x55]) + member[spot + 1 :]
        elif kind == "cut":
            member = member[: pick.randrange(1, len(member) - 4)]
        elif kind == "headless":
            member = member[5:]
        elif kind == "noise before":
            noise = bytes(pick.randrange(256) for _ in range(pick.randrange(1, 500))) + web_archives.GZIP_START + web_archives.VERSION_START
            parts.append(noise)
            at += len(noise)
        if kind in ("whole", "noise before"):
            kept.append((at, len(member)))
        parts.append(member)
        at += len(member)
    return b"".join(parts), kept


@pytest.mark.parametrize("packed", [True, False])
def test_reader_recovers_records_around_damage(spark, scratch, packed):
    pick = random.Random(11)
    records = [web_archives.page_record(f"urn:page:{i}", "u", pick.randbytes(pick.randrange(300, 3000)), None, "2026-01-01T00:00:00Z") for i in range(200)]
    members = [web_archives._member(r) for r in records] if packed else records
    data, kept = damaged(members, pick)
    os.makedirs(f"{scratch}/in")
    name = f"{scratch}/in/made-up.warc" + ".gz" * packed
    with open(name, "wb") as file:
        file.write(data)
    found = read_archives(spark, f"{scratch}/in").orderBy("offset").collect()
    assert [(r["offset"], r["length"]) for r in found if r["record_type"]] == kept
    assert any(r["record_type"] is None for r in found)
    # Records and gaps together cover the file.
    end = 0
    for r in found:
        assert r["offset"] == end
        end += r["length"]
    assert end == len(data)
