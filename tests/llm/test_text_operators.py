"""Operators on single texts, against brute-force versions on small made-up rows."""

import math
import random
from collections import Counter

import xxhash

from dupsift.llm.page_text import extract_main_text, main_text
from dupsift.llm.quality_rules import apply_quality_rules
from dupsift.llm.simhash import fingerprints, keep_one_of_each, simhash_components
from dupsift.llm.token_counts import PieceCounter, count_tokens, fit_scores

SPACES = " \t\n\x0b\f\r"


def words_of(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def odd_texts(seed=5):
    """Made-up texts: repeats, odd spaces, blanks, symbols and letters of several scripts."""
    pick = random.Random(seed)
    vocabulary = ["the", "The", "ünder", "of,", "a", "b", "c", "#x&", "日本", "é", "long-word", "x|y", "é", " z"]
    texts = [None, "", " ", "\n\n", "one", "one two", "a a a a a", "a b a b a b", "A b\r\nA b\r\nA b", "\x0bq\x0c w\te", "a b c"]
    for n in (3, 7, 30, 60, 200):
        for size in (3, 14):
            texts.append("".join(pick.choice(vocabulary[:size]) + pick.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n)))
    return texts + texts[-3:]


def test_quality_measures_equal_brute_force(documents):
    texts = odd_texts()
    docs = documents(enumerate(texts)).selectExpr("*", "'mine' AS Kept", "1 AS n_words")
    rows = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = words_of(text)
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, text
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_rules_remove_lines_then_documents(documents):
    prose = " ".join(f"word{i}" for i in range(120)) + "."
    menu = "Home | News | Sport | Weather | Contact"
    loud = "BUY!! NOW!! $$$ " * 20
    rows = apply_quality_rules(documents([(1, prose), (2, f"{menu}\n{prose}\nAll rights reserved."), (3, f"{prose}\n{loud * 4}")]))
    found = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in rows.collect()}
    assert found == {1: (True, prose), 2: (True, prose), 3: (False, prose)}


def slow_fingerprint(text):
    words = [w.encode() for w in words_of("".join(c.lower() if c.isascii() else c for c in text or ""))]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(documents):
    pick = random.Random(3)
    texts = odd_texts()
    base = [f"w{pick.randrange(90)}" for _ in range(400)]
    for _ in range(60):
        copy = list(base)
        copy[pick.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    docs = documents([(1000 - i, t) for i, t in enumerate(texts)])
    prints = {r["id"]: r["fp"] % (1 << 64) for r in fingerprints(docs, 3).collect()}
    assert prints == {1000 - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r["id"]: r["component"] for r in simhash_components(docs, 3, 2).collect()}
    assert found == group
    kept = keep_one_of_each(docs.unionAll(docs), 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_crowded_index_entries_lose_no_link(spark, monkeypatch):
    from dupsift.llm import simhash
    from dupsift.operators.graph import connected_components

    pick = random.Random(9)
    values = {pick.getrandbits(64) - (1 << 63)}
    while len(values) < 60:
        values.add(pick.choice(sorted(values)) ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)))
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    label = lambda edges: sorted(map(tuple, connected_components(edges).collect()))
    expected = label(simhash.fingerprint_links(prints, 2))
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", 2)
    assert label(simhash.fingerprint_links(prints, 2)) == expected
    assert len(expected) == 59


def slow_count(text, pieces):
    unknown = min(pieces.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        width = len(text[end - 1].encode())
        options = [] if text[end - 1] in pieces else [(best[-1][0] + width * unknown, -(best[-1][1] + width))]
        options += [(best[s][0] + pieces[text[s:end]], -(best[s][1] + 1)) for s in range(end) if text[s:end] in pieces]
        score, count = max(options)
        best.append((score, -count))
    return best[-1][1]


def test_token_counts_equal_brute_force(documents):
    letters = "abcé"
    pick = random.Random(1)
    pieces = {"".join(pick.choice(letters) for _ in range(pick.randrange(1, 5))): -float(pick.randrange(1, 9)) for _ in range(40)}
    pieces |= {"▁": -3.0, "▁a": -2.0, "▁ab": -2.5}
    texts = ["".join(pick.choice(letters + "z  \n") for _ in range(n)) for n in (0, 1, 5, 40, 300)] + [None, "abc" * 500]
    found = {r["id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(documents(enumerate(texts)), pieces).collect()}
    for i, text in enumerate(texts):
        words = words_of(text or "")
        assert found[i] == (len(words), sum(slow_count("▁" + w, pieces) for w in words))


def test_scores_are_fitted_to_the_documents(documents):
    pieces = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -1.0, "▁a": -5.0, "▁ab": -1.0, "zz": -1.0}
    docs = documents([(1, "ab ab ab ab a"), (2, "b ab"), (3, None), (4, "é")])
    fitted = fit_scores(docs.repartition(3), pieces)
    # Five times ▁ab, one each of ▁b as two pieces and of ▁a; é is no piece, but the ▁ before it is.
    uses = {"▁ab": 5, "▁": 3, "b": 1, "a": 1} if fitted["a"] > fitted["zz"] else {"▁ab": 5, "▁": 2, "b": 1, "▁a": 1}
    total = sum(uses.values()) + 0.1 * len(pieces)
    assert {p: round(s, 9) for p, s in fitted.items()} == {p: round(math.log((uses.get(p, 0) + 0.1) / total), 9) for p in pieces}
    assert fit_scores(docs.limit(0), pieces) == pieces


def test_token_counts_do_not_depend_on_what_was_learned_before():
    counter = PieceCounter({"▁": -1.0, "a": -math.log(3), "aa": -1.5})
    counter.learn([b"aaa", b"aab"])
    counter.learn([b"a"])
    assert counter.counts == {b"aaa": 3, b"aab": 3, b"a": 2}


# Made-up page with furniture of every kind around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no, no, no";</script></head>
<body class="page"><header>Site</header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, lots, really, of them.</div>
<div id=content><h1>Fish &amp; chips</h1><p>First paragraph, with commas, and <b>some   bold</b>&nbsp;text in it.
<p>Second one<br>is short.<ul><li>item</ul><div class="ad">Buy, buy, buy, and buy again, all day long.</div>
<form><p>Your name, please, and your address, too.</p></form><p>&#169; caf&eacute; &lt;ok&gt;</div>
<div class="sidebar"><p>Other stories, many of them, and more, and more.</p></div>
<section id="comments"><p>Great article, thanks, I agree with all of it.</p></section><footer>&copy; Site</footer>"""


def test_page_text_keeps_the_article_only(spark):
    expected = "Fish & chips\nFirst paragraph, with commas, and some bold text in it.\nSecond one is short.\nitem\n© café <ok>"
    pages = spark.createDataFrame(
        [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "just words", None), (1, "u", PAGE, "x")],
        "page_id long, url string, html string, text string",
    )
    rows = extract_main_text(pages)
    assert rows.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, rows.fillna("").collect())) == sorted(
        [(1, "u", expected, len(expected))] * 2 + [(2, "", "", 0), (3, "u", "", 0), (4, "u", "just words", 10)]
    )


def test_page_text_survives_broken_and_deep_markup():
    assert main_text("<div>" * 5000 + "deep text") == "deep text"
    assert main_text("<p>cut off <a href='x") == "cut off"
    assert main_text("<script>never closed, at all") == ""
    assert main_text("</div></p>a<p>b</span></p></table>c") == "a\nb\nc"
