"""Near-duplicates, repeated lines, leaks, toxicity, token files and packing on small made-up corpora."""

import os
import random
import zlib

import numpy as np
import pytest

from sessionlens.llm import packing
from sessionlens.llm.decontamination import EDITED_FROM, ItemIndex, edit_distance, find_contamination, remove_contaminated
from sessionlens.llm.near_duplicates import keep_one_of_each, near_duplicates
from sessionlens.llm.packing import best_fit, empty_bins, pack_documents
from sessionlens.llm.repeated_lines import remove_repeated_lines
from sessionlens.llm.token_store import KeyIndex, find_documents, read_token_store, write_token_store
from sessionlens.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, hash string, node int, version long, lines string"


def documents(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in rows], DOCS)


def sentence(rng, words):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for size in (5, 30, 80, 200):
        base = sentence(rng, size).split()
        for _ in range(12):  # drifting copies: some links hold, some don't
            for _ in range(rng.randint(0, max(1, size // 40))):
                base = base.copy()
                base[rng.randrange(size)] = f"new{rng.random()}"
            texts.append(" ".join(base))
        texts += [" ".join(base)] * 3
    shared = sentence(rng, 40)
    texts += [f"{shared} {sentence(rng, 60)}" for _ in range(30)]
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = root.copy()
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    docs = documents(spark, enumerate(texts))
    got = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_copies_too_far_from_the_original_still_find_each_other(spark):
    rng = random.Random(8)
    original = sentence(rng, 120).split()

    def edited(words, places):
        return [f"edit{rng.random()}" if i in places else w for i, w in enumerate(words)]

    variant = edited(original, {10, 30, 50, 70})  # beyond 85% of the original
    copies = [original, variant]
    copies += [edited(original, {rng.randrange(120)}) for _ in range(30)]
    copies += [edited(variant, {rng.randrange(120)}) for _ in range(10)]
    copies += [edited(original, set(rng.sample(range(120), 6))) for _ in range(20)]
    sets = [{tuple(c[i : i + 3]) for i in range(len(c) - 2)} for c in copies]
    group = list(range(len(copies)))
    for _ in copies:
        group = [min(group[j] for j, t in enumerate(sets) if 100 * len(s & t) >= 85 * len(s | t)) for s in sets]
    rows = near_duplicates(documents(spark, [(i, " ".join(c)) for i, c in enumerate(copies)]), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert len(set(group)) > 2


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (2, text + " more"), (None, text), (3, None), (4, ""), (9, "short"), (9, "other words")]
    docs = documents(spark, rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.select("doc_id", "text").collect() if r.doc_id != 3) == [(2, text + " more"), (4, ""), (9, "other words"), (9, "short")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_stay_beside_duplicates_of_the_same_id(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text), (None, text), (None, "unique without an id"), (7, text + " more"), (7, "unique under a repeated id"), (None, None)]
    kept = keep_one_of_each(documents(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[0], rows[2], rows[4], rows[5]}


def brute_force_lines(docs, least):
    """Delete every line that lies in a run of enough words with an earlier copy."""
    lines = {d: [x for x in (t or "").split("\n")] for d, t in docs}
    places, result = {}, {}
    for d in sorted(lines):
        solid = [i for i, x in enumerate(lines[d]) if x.strip()]
        for a in range(len(solid)):
            for b in range(a + 1, len(solid) + 1):
                run = tuple(lines[d][i] for i in solid[a:b])
                places.setdefault(run, []).append((d, solid[a], solid[a:b]))
    cut = {d: set() for d in lines}
    for run, found in places.items():
        if sum(len(x.split(" ")) for x in run) >= least:
            for d, _, at in sorted(found)[1:]:
                cut[d] |= set(at)
    for d, t in docs:
        result[d] = None if t is None else "\n".join(x for i, x in enumerate(lines[d]) if i not in cut[d])
    return result


@pytest.mark.parametrize("least", [1, 7, 50])
def test_repeated_runs_match_brute_force(spark, least):
    rng = random.Random(least)
    pool = [" ".join(["w"] * rng.randint(1, max(2, least // 3))) + f" {i}" for i in range(12)] + ["", " "]
    rows = [(0, None), (1, "")]
    rows += [(i, "\n".join(rng.choice(pool) if rng.random() < 0.9 else f"only {i} {k}" for k in range(rng.randint(1, 14)))) for i in range(2, 50)]
    rows += [(60, rows[10][1]), (61, "z " * 70), (62, "z " * 70)]
    docs = documents(spark, rows)
    got = remove_repeated_lines(docs, least)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == brute_force_lines(rows, least)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_one_place(spark):
    passage = "\n".join(f"{sentence(random.Random(i), 8)}" for i in range(10))
    rows = [(1, f"first\n{passage}"), (2, f"{passage}\nsecond"), (2, f"{passage}\nsecond"), (None, "alone " * 60), (None, "alone " * 60)]
    got = sorted((r.doc_id or 0, r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, rows)).collect())
    assert got == [(0, "alone " * 60, 0)] * 2 + [(1, rows[0][1], 0)] + [(2, "second", 10)] * 2


def test_words_of_a_repeated_run_need_no_spaces(spark):
    tabs = "\t".join(map(str, range(60)))
    signs = "".join(chr(0x4E00 + i) for i in range(120))  # stands for running Chinese text
    rows = [(i, f"{i}\n{text}") for i, text in enumerate([tabs, tabs, signs, signs, signs[:40], signs[:40]])]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 1, 4: 0, 5: 0}


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        previous, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_is_exact():
    rng = random.Random(9)
    for _ in range(400):
        item, text = ("".join(rng.choices("abé", k=rng.randint(1, 20))) for _ in range(2))
        assert edit_distance(item, text) == plain_distance(item, text)


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(11)
    items = [(i, " ".join("".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 50)))) for i in range(60)]
    rows, leaks = [(1000, None), (1001, ""), (1002, "word")], set()
    for i, text in items:
        for edits in (0, len(text) // 50, len(text) // 20):
            changed = list(text.upper() if edits else text)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(["x", "", "yz"])
            doc = len(rows)
            rows.append((doc, f"{sentence(rng, 80)}\n{''.join(changed)} {sentence(rng, 40)}"))
            leaks.add((doc, i))
        rows.append((len(rows), sentence(rng, 100)))
    docs = documents(spark, rows)
    bench = spark.createDataFrame([*items, (None, None), (99, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}
    assert got <= leaks and len(got) >= 0.99 * len(leaks)
    clean = remove_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in got}
    assert find_contamination(docs, bench.limit(0)).count() == 0


def leaked(items, rng, edits):
    """A made-up text around each item, with that share of the item's characters changed; the numbers of those found."""
    texts = []
    for text in items:
        changed = list(text)
        for at in rng.sample(range(len(text)), int(len(text) * edits)):
            changed[at] = rng.choice(["x", "", changed[at] + "y"])
        texts.append(f"{sentence(rng, 40)} {''.join(changed)} {sentence(rng, 40)}")
    return {t for t, i, _ in ItemIndex(list(enumerate(items))).search(texts) if t == i}


@pytest.mark.parametrize("edits", [0.1, 0.15, 0.2])
@pytest.mark.parametrize("words", [5, 16, 38])
def test_leaks_are_found_with_many_scattered_edits(words, edits):
    rng = random.Random(words)
    items = [" ".join("".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 8))) for _ in range(words)) for _ in range(300)]
    assert len(leaked(items, rng, edits)) >= 0.97 * len(items)


def test_short_items_and_texts_without_spaces_are_found():
    rng = random.Random(3)
    items = ["".join(rng.choices("abcdefghiklmnorstu", k=size)) for size in range(1, 70)]
    assert len(leaked(items, rng, 0)) == len(items)
    edited = {i for i, text in enumerate(items) if len(text) >= EDITED_FROM}
    assert leaked(items, rng, 0.2) >= edited
    # Random characters, as in running Chinese text.
    signs = [chr(c) for c in range(0x4E00, 0x5E00)]
    items = ["".join(rng.choices(signs, k=size)) for size in (4, 12, 30, 90, 200)]
    texts = ["".join(rng.choices(signs, k=300)) + item + "".join(rng.choices(signs, k=300)) for item in items]
    assert list(ItemIndex(list(enumerate(items))).search(texts)) == [(i, i, 0) for i in range(len(items))]


def test_words_are_not_found_in_other_words():
    items = ["yes", "water", "42", "(no)", "photosynthesis", "水"]
    texts = ["Yesterday, two hours later", "waters 420 142 photosyntheses", "say YES; water", "it is 42.", "why(no)t", "Photosynthesis", "河水流", "eyes yes"]
    assert {(t, i) for t, i, _ in ItemIndex(list(enumerate(items))).search(texts)} == {(2, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 0)}


def test_toxicity_on_held_out_misspellings(spark):
    # Invented insults between harmless syllables.
    rng = random.Random(6)
    insults = ["blockhead", "nitwit", "dunderhead"]
    rows, labels = [], []
    for i in range(600):
        words = sentence(rng, 60).split()
        if i % 3 == 0:
            words[::20] = rng.choices(insults, k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    rows += [(1000, sentence(rng, 30) + " blockheadd nitwitt"), (1001, sentence(rng, 30)), (1002, None), (1003, "")]
    docs = documents(spark, rows).withColumnRenamed("node", "score")
    model = fit_toxicity(docs, spark.createDataFrame([*labels, (1001, None)], "doc_id long, toxic int"))
    scored = score_toxicity(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert np.mean([(got[i] >= 0.5) == bool(t) for i, t in labels]) > 0.97
    assert got[1000] >= 0.5 > max(got[1001], got[1002], got[1003])
    nothing = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs, nothing).collect()}) == 1


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    index = KeyIndex.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    others = np.arange(20000, dtype=np.int64) * 7 + 1
    assert (index.slots(np.setdiff1d(others, keys)) >= 0).mean() < 0.001


TEXTS = [None, "", " ", "Don't stop, 3.5 É!! ΑΣ ΣΣ.", "a\x1cb\x85c d", "́ ́a", '"" \'s', "word " * 9000, "tail."]


def encoded(tokenizer_file, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids, 1]


def test_token_store_round_trip(spark, tokenizer_file, tmp_path):
    rows = [(i * 3 - 5, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (4, "again four")]
    write_token_store(documents(spark, rows), str(tmp_path / "store"), tokenizer_file)
    got = sorted(read_token_store(spark, str(tmp_path / "store"), with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d or 0))
    total = 0
    for row in got:
        assert row.ids in [encoded(tokenizer_file, t) for d, t in rows if d == row.doc_id]
        assert (row.start, row.n_tokens) == (total, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        total += row.n_tokens
    # By id: known ones, a repeated one, and some that the store doesn't hold.
    looked_up = {r.doc_id: r.ids for r in find_documents(spark, str(tmp_path / "store"), [-5, 4, 4, 10, 5, 10**12]).collect()}
    first = {r.doc_id: r.ids for r in reversed(got)}
    assert looked_up == {d: first[d] for d in (-5, 4, 10)}
    assert find_documents(spark, str(tmp_path / "store"), [10**12]).count() == find_documents(spark, str(tmp_path / "store"), []).count() == 0
    write_token_store(documents(spark, []), str(tmp_path / "none"), tokenizer_file)
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0
    assert find_documents(spark, str(tmp_path / "none"), [1]).count() == 0


def test_packing_places_every_token_once(spark, tokenizer_file):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "again three"), (3, "again three")]
    got = pack_documents(documents(spark, rows), tokenizer_file, capacity=500).toPandas()
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.length.sum() <= 500
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    ids = encoded(tokenizer_file, TEXTS[7])
    long = got[got.doc_id == 7].sort_values("piece")
    assert list(long.start) == list(range(0, len(ids), 500))
    assert list(long.ids_crc32) == [zlib.crc32(np.array(ids[a : a + 500], "<u4").tobytes()) for a in range(0, len(ids), 500)]
    assert got.length.sum() == sum(len(encoded(tokenizer_file, t)) for _, t in rows)
    assert got.sequence_id.nunique() == -(-got.length.sum() // 500)
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0


def test_equal_pieces_spread_over_packing_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    pieces = spark.range(400).selectExpr("cast(null as long) doc_id", "0 piece", "0L start", "1L length", "7L ids_crc32")
    packed = packing._packed(pieces, 4096, 1).toPandas()
    assert len(packed) == 400 and packed.groupby("sequence_id").size().max() < 120


def test_local_search_empties_bins():
    # Each pair of 60s leaves room that only an exchange can use.
    sizes = [50, 50, 60, 40, 70, 30, 45, 55]
    bins = [[0, 2][:1], [1], [2], [3, 7], [4], [5, 6]]
    improved = empty_bins([b.copy() for b in bins], sizes, 100)
    assert len(improved) < len(bins) and sorted(i for b in improved for i in b) == list(range(8))
    rng = random.Random(8)
    for _ in range(30):
        sizes = [rng.randint(1, 100) for _ in range(60)]
        bins = best_fit(sizes, 100)
        better = empty_bins([b.copy() for b in bins], sizes, 100)
        assert len(better) <= len(bins) and all(sum(sizes[i] for i in b) <= 100 for b in better)
        assert sorted(i for b in better for i in b) == list(range(60))
