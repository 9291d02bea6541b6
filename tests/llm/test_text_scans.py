"""Licence notices, secrets, fingerprints and chats against plain Python versions."""

import hashlib
import random
import re

import pytest

from sessionlens.llm.chat import chat_digests, format_chats, final_messages, read_turns
from sessionlens.llm.fingerprints import compare_with_next, edited
from sessionlens.llm.licenses import scan_licenses
from sessionlens.llm.secrets import find_secrets

DOCS = "doc_id long, text string, words string, hits int, own boolean"


def documents(spark, texts, first=0):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "x", 1, True) for i, t in enumerate(texts)], DOCS)


def test_license_phrases(spark):
    rng = random.Random(3)
    parts = ["GNU", "General", "Public", "License", "MIT", "License,", "CC-BY", "cc", "by", "Apache", "License.", "é", "x1", "the", "\n", "K", "nc"]
    texts = [None, "", " ,", "MIT LICENSE mit license", "gnu gnu general public license"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_secrets_match_regular_expressions(spark):
    # All values are made up; none was ever a credential.
    rules = {
        "assign": (re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    rng = random.Random(5)
    parts = ["token", "api_key", "APIKEY", "secret", "AKIA", "0123456789abcdef", "deadbeef", "ABCDEFGH12345678", "=", ":", " ", "'", '"', "é", "\n", "ab"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 16))) for _ in range(3000))]
    got = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), list(rules).index(k), m.end()) for k, (rule, keep) in rules.items() for m in rule.finditer(text or "") if keep(m)]
        assert [(s.start, list(rules).index(s.kind), s.end) for s in got[i] if s.kind in rules] == sorted(expected)


def test_further_secret_kinds(spark):
    # Made up in the shape of real tokens.
    texts = ["x ghp_" + "xY" * 18, "-----BEGIN RSA PRIVATE KEY-----", "ghp_short"]
    got = [[s.kind for s in r.spans] for r in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [["github"], ["private_key"], []]


@pytest.mark.parametrize("count", [0, 1, 2, 60])
def test_fingerprints_follow_the_next_document(spark, count):
    rng = random.Random(count)
    texts = [" ".join(rng.choices("abcdefghij", k=rng.randint(0, 60))) + "é" * (i % 3) for i in range(count)]
    if count > 10:
        texts[3], texts[7], texts[8] = None, texts[6], "long " * 20000
    rows = sorted(compare_with_next(documents(spark, texts).repartition(3)).collect())
    assert [r.doc_id for r in rows] == list(range(count))
    plain = [t or "" for t in texts]
    for i, row in enumerate(rows):
        changed = edited(plain[i], plain[(i + 1) % count])
        assert row.n_chars == len(plain[i]) == len(changed) or len(plain[(i + 1) % count]) < len(plain[i]) // 4
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == rows[(i + 1) % count].fingerprint) == (row.near_next == 1)
    if count > 10:
        assert rows[6].fingerprint == rows[7].fingerprint


def test_fingerprints_estimate_weighted_similarity():
    from collections import Counter

    from sessionlens.llm.fingerprints import fingerprints, likeness

    rng, errors = random.Random(1), []
    for _ in range(60):
        a = rng.choices(range(300), k=400)
        b = a[: rng.randint(0, 400)] + rng.choices(range(300), k=200)
        x, y = Counter(a), Counter(b)
        exact = sum((x & y).values()) / sum((x | y).values())
        first, second = fingerprints([" ".join(map(str, a)), " ".join(map(str, b))])
        errors.append(likeness(first, second) - exact)
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < 0.3


def test_long_texts_without_a_common_word_have_unlike_fingerprints():
    from sessionlens.llm.fingerprints import fingerprints, likeness

    first, second = fingerprints([" ".join(f"{side}{i}" for i in range(50_000)) for side in "ab"])
    assert likeness(first, second) < 0.05


def test_chats_survive_control_strings(spark):
    # Invented turns, some full of the template's own marks.
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<", "|", "\\", "<\\|", "é", "ok "]
    rng = random.Random(2)
    chats = {c: [(rng.choice(["user", "assistant", "system", "a\\n\nb\\", "<|x"]), "".join(rng.choices(parts, k=rng.randint(0, 12)))) for _ in range(rng.randint(1, 7))] for c in range(60)}
    rows = [(c, n, role, text or None) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()}
    for c, turns in chats.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_events_fold_into_final_messages(spark):
    # An invented log: a streamed answer, an edited question, an answer generated twice.
    events = [
        (1, 1, "a", "message", "user", "Hello"),
        (1, 2, "b", "delta", "assistant", "Hi "),
        (1, 3, "b", "delta", None, "there"),
        (1, 4, "a", "edit", None, "Hello?"),
        (1, 5, "b", "regenerate", None, None),
        (1, 6, "b", "delta", None, "Good "),
        (1, 7, "b", "delta", None, "day"),
        (1, 8, "c", "message", "user", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    found = final_messages(log).orderBy("place").select("role", "text").collect()
    assert [tuple(r) for r in found] == [("user", "Hello?"), ("assistant", "Good day"), ("user", "")]
    chat = format_chats(log)
    turns = chat.select(read_turns(chat.formatted).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [tuple(r) for r in found]
    assert format_chats(log.limit(0)).count() == 0
