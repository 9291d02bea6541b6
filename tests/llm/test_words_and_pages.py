"""Spelling variants, collocations and page texts against brute force, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sessionlens.llm import collocations as phrases
from sessionlens.llm.count_automaton import CountAutomaton
from sessionlens.llm.html_text import extract_main_text
from sessionlens.llm.spelling import letter_runs, spelling_variants

# ---------------------------------------------------------------- spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> set[tuple]:
    form = {}
    rows = set()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(4, 8))) for _ in range(900)}
    words |= {"x" * 300, "x" * 301, "ßtraße", "Éclair", "éclair"}
    counts = {w: rng.choice([1, 2, 3, 4, 9, 30]) for w in words}
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0), ("", 0)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"))
    assert {tuple(r) for r in found.collect()} == expected_variants({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})


def test_spelling_variants_of_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling_variants(letter_runs(docs)).collect() == []


def test_letter_runs_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Ab-ÉC 3d\n日本 ab")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["ab", "Éc", "d", "ab"]


# ---------------------------------------------------------------- collocations


def test_automata_add_up_and_weigh():
    rng = np.random.default_rng(1)
    total, automata = Counter(), []
    for _ in range(4):
        rows = [tuple(rng.integers(-3, 3, rng.integers(1, 4)).tolist()) for _ in range(50)]
        total.update(rows)
        columns = [np.array([r[i] if i < len(r) else 0 for r in rows]) for i in range(3)]
        built = CountAutomaton.build(columns, np.ones(50, np.int64), np.array([len(r) for r in rows]))
        automata.append(CountAutomaton.from_bytes(built.to_bytes()))
    united = CountAutomaton.union(automata)
    asked = [(a, b, c)[:n] for a in range(-4, 4) for b in range(-4, 4) for c in (0, 2) for n in (1, 2, 3)]
    columns = [np.array([r[i] if i < len(r) else 0 for r in asked]) for i in range(3)]
    assert united.weigh(columns, np.array([len(r) for r in asked])).tolist() == [total[r] for r in asked]


def expected_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if 100 * max(longer, default=0) < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        rows += [(lang, i, p, -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return rows


@pytest.mark.parametrize("shard", [phrases.SHARD_PHRASES, 50])
def test_collocations_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_PHRASES", shard)
    rng = random.Random(2)
    docs = []
    for i in range(300):
        words = rng.choices(["New", "york", "the", "of", "a", "b-c", "日本"], [3, 3, 9, 5, 1, 1, 1], k=rng.randint(0, 40))
        docs.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in words), rng.choice(["en", "de", None])))
    docs += [(None, "en"), ("", None), ("the of " * 3000, "en")]
    found = phrases.collocations(spark.createDataFrame(docs, "text string, lang string"), min_count=5, top=40)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected_collocations(docs, 5, 40))


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


# ---------------------------------------------------------------- page texts


def texts(spark, rows: list[tuple]) -> dict:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_named_elements(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>x";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li>Home</nav><!-- <p>no</p> --><div class="ad-slot">Buy</div>
    <div class=cookie-notice>Cookies</div><form>Mail <input name="a>b"></form><article><header><h1>A &amp; B &lt;3</h1></header>
    <p>One <b>bold<br>line&nbsp;here<p>Two <i title="x > y">it</i>alic <div class="comments"><article>First!</article></div></p>
    <ul><li>item</li></ul></article><aside>More</aside><footer>&copy; x</footer>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "odd", ""), (4, None, "plain  text"), (5, None, "<p>cut <a href='x"), (6, None, "<nav>only")]
    assert texts(spark, rows) == {1: "A & B <3\nOne bold line here\nTwo italic\nitem", 2: "", 3: "", 4: "plain text", 5: "cut", 6: ""}


def test_unnamed_template_branches_go(spark):
    """Nothing names itself here: only the tree tells the menu and the slogan from the text."""
    page = '<body><div id="x1"><div>Home</div><div>Shop</div></div><div id="x2"><h1>Title {0}</h1><p>Story {0} of {1}</p></div><div id="x3">Call 555 {2}</div>'
    names = ["ann", "bob", "cem", "dan", "eve", "fay", "gus", "hal"]
    rows = [(i, f"https://shop.example/{i}", page.format(n, n * 2, i)) for i, n in enumerate(names)]
    rows.append((99, "https://other.example/", page.format("zoe", "zoe", 1)))
    found = texts(spark, rows)
    assert found[0] == "Title ann\nStory ann of annann"
    assert found[99] == "Home\nShop\nTitle zoe\nStory zoe of zoe\nCall 555 1"  # a single page has no template


def test_rare_template_branches_go(spark):
    """On a large site, a menu that only a few pages have is still part of a template."""
    rows = [(i, f"http://big.example/{i}", f"<body><p>Story {chr(97 + i % 26) * (i // 26 + 1)}") for i in range(5000)]
    menu = '<body><div id="menu-of-old-pages">Home</div><p>Tale {0}'
    rows += [(5000 + i, f"http://big.example/old/{i}", menu.format(name)) for i, name in enumerate(["ann", "bob", "bob", "cem"])]
    found = texts(spark, rows)
    assert len(found) == 5004 and found[27] == "Story bb"
    assert [found[5000 + i] for i in range(4)] == ["Tale ann", "Tale bob", "Tale bob", "Tale cem"]


def test_copies_of_one_page_stay(spark):
    page = "<body><nav>Menu</nav><div>The same story</div>"
    assert set(texts(spark, [(i, "http://m.example/", page) for i in range(5)]).values()) == {"The same story"}


def test_very_long_and_deep_pages(spark):
    rows = [(1, "http://a.example", "<div>" * 20_000 + "deep"), (2, "http://a.example", "<p>word " * 100_000), (3, None, '<a ="' * 20_000)]
    found = texts(spark, rows)
    assert found[1] == "deep" and found[2].count("\n") == 99_999 and found[3] == ""
