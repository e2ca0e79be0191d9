"""Operators on single texts, against plain versions and the libraries they must agree with."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigilflow.llm import byte_bpe, credentials, decontamination, language_id, token_counts, token_store, toxicity

ALPHABETS = ["abcdefghij ", "éüñß ÀΣ\n\t", " \n  a!.", "日本語ひらがな ", "=-_*# ", "\x85\xa0 　​ab1²Ⅷ٣\x1c", "ab",
             "the ing er", "'s't're I'll"]


def odd_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    texts = ["", " ", "\n\n", "a" * 50_000, "ab" * 20_000, " " * 3000, "x \r\n y", "<|endoftext|>"]
    while len(texts) < count:
        alphabet = rng.choice(ALPHABETS)
        texts.append("".join(rng.choices(alphabet, k=rng.randint(0, 40))))
    return texts


def read(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def table(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    lines = read("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, *odd_texts(1500)]
    found = table(spark, texts).select("doc_id", byte_bpe.round_trip(F.col("text"), lines).alias("x"),
                                       byte_bpe.token_ids(F.col("text"), lines).alias("ids"))
    found = found.select("doc_id", "x.*", "ids", byte_bpe.text_of_ids(F.col("ids"), lines).alias("again"))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == row.ids == library.encode_ordinary(text)
        assert row.decoded == row.again == text


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_tokens_add_up_and_follow_the_rule(spark, rule):
    lines = read("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBPE(lines)
    texts = [None, *odd_texts(300, seed=2), "one\ntwo three\n\n\nfour"]
    for row in table(spark, texts).select("doc_id", token_counts.line_tokens(F.col("text"), lines, rule).alias("x")).collect():
        text = texts[row.doc_id] or ""
        assert "".join(text[p.start:p.end] for p in row.x) == text
        assert all(text[p.start:p.end].find("\n") in (-1, p.end - p.start - 1) for p in row.x)
        expected = [0.0] * len(row.x)
        bounds = [len(text[:p.end].encode()) for p in row.x]
        at = 0
        for token in bpe.encode(text).tolist():
            size = len(bpe.bytes_of[token])
            for byte in {"start": [at], "end": [at + size - 1], "share": range(at, at + size)}[rule]:
                expected[next(i for i, b in enumerate(bounds) if byte < b)] += 1 / (size if rule == "share" else 1)
            at += size
        assert [p.tokens for p in row.x] == pytest.approx(expected)


def test_word_encoder_equals_the_library():
    source = read("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    encoder = token_store.WordEncoder(source)
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()]
    texts = [*odd_texts(1500, seed=3), " ".join(letters), "Don't STOP.,now ΑΣ ΑΣ, ΣΑΣ. naïve Über!? it's I'LL"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_token_files_keep_order_and_offsets(spark, scratch):
    source = read("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    texts = [None, "", "same", "same", *odd_texts(200, seed=4)]
    docs = table(spark, texts).withColumn("tokens", F.lit("clash")).orderBy(F.rand(1))
    token_store.write(docs, f"{scratch}/tokens", source)
    stored = token_store.read(spark, f"{scratch}/tokens")
    rows = stored.withColumn("crc", token_store.crc32_of_ids(F.col("tokens"))).orderBy("doc_id").collect()
    start = 0
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)
    part = token_store.read(spark, f"{scratch}/tokens", 10, 12)
    assert [r.start for r in part.orderBy("doc_id").collect()] == [r.start for r in rows[10:13]]


# The secrets below are made up for these tests.
def test_credentials_follow_the_plain_rules(spark):
    rng = random.Random(7)
    parts = ['token = "', "password:", "API_KEY=", "api-key=", "secret", " = ", "AKIA", "ABCDEFGH12345678", "deadbeef01234567",
             "0123abcd", "ab", '"', " ", "\n", "é", "ſecret=", "aB3dE6gH9jK2mN5pQ8sT1vW4", "user: bob", "https://host.example/x"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000))]
    plain = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    rows = table(spark, texts).select("doc_id", credentials.spans(F.col("text")).alias("x")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(plain.values())
                    for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if k == 0 else 0)) if len(m[group]) >= least]
        base = [(s.start, credentials.BASE_KINDS.index(s.kind), s.end) for s in row.x if s.kind in credentials.BASE_KINDS]
        assert base == sorted(expected), text


def test_weak_parts_count_only_together():
    token, address = "aB3dE6gH9jK2mN5pQ8sT1vW4", "https://db.example/x"
    kinds = lambda text: [s[0] for s in credentials.find_spans(text)]
    assert kinds(f"see {token} there") == kinds(f"open {address} now") == kinds("user: bob") == []
    assert kinds(f"user: bob and {token} at {address}") == ["identifier", "secret", "endpoint"]
    assert kinds(f"{token}\n\n{address}") == []
    assert kinds(f"{token} {'word ' * 100}{address}") == []


def test_short_assigned_values_count_beside_an_identifier_or_address():
    kinds = lambda text: [s[0] for s in credentials.find_spans(text)]
    assert kinds("user: bob\npassword: hunter2\nhttps://db.example/x") == ["identifier", "secret", "endpoint"]
    assert kinds("password: hunter2 for user: bob") == ["secret", "identifier"]
    assert kinds("password: hunter2") == kinds("password: hunter2\n\nuser: bob") == []
    assert kinds("token: https://db.example/x") == []
    assert credentials.find_spans("password: hunter2 user: bob")[0] == ("secret", 0, 17)


def test_redaction_replaces_secrets_only(spark):
    texts = [None, "", "plain words", 'a token = "0123456789abcdef0123" b', "deadbeefdeadbeef and deadbeefdeadbee"]
    rows = table(spark, texts).select(credentials.redact(F.col("text")).alias("x")).collect()
    assert [r.x for r in rows] == [None, "", "plain words", 'a [REDACTED]" b', "[REDACTED] and deadbeefdeadbee"]


def invented(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(["an", "er", "tion", "the", "ou", "ish", "ble", "re"], k=rng.randint(1, 4))) for _ in range(count)]


def test_leaks_find_edited_copies_and_nothing_else(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(invented(rng, rng.randint(15, 50)))) for i in range(30)] + [(30, None), (31, ""), (32, "two words")]
    texts, expected = [None, ""], set()
    for i, text in items[:30]:
        for share in (0.0, 0.1, 0.19, 0.6):
            words = text.upper().split()
            for at in rng.sample(range(len(words)), int(share * len(words))):
                words[at] = rng.choice([f"edited{at}", f"{words[at]} added{at}"]) if share == 0.1 else f"edited{at}"
            if share <= 0.2:
                expected.add((len(texts), i))
            texts.append(" ".join([*invented(rng, rng.randint(0, 300)), *words, *invented(rng, 100)]) + ".")
    texts += [" ".join(invented(rng, 300)) for _ in range(50)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = table(spark, texts).withColumn("item_id", F.lit(-1))
    for block in (20_000, 10):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        found = docs.select("doc_id", F.inline(decontamination.leaks(docs, benchmark))).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    assert docs.limit(0).select(F.inline(decontamination.leaks(docs.limit(0), benchmark))).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "zt"], "cc": ["ción", "os", "ña", "el"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(rng.randint(1, 60))), lang)
            for i, (lang, s) in enumerate(list(sounds.items()) * 60)]
    model = language_id.fit(spark.createDataFrame(rows[:120] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(-1, None, "und"), (-2, "", "und"), (-3, "12 !?", "und")]
    tested = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    found = tested.select("lang", language_id.predict(F.col("text"), model).alias("x")).collect()
    assert all(r.x.lang_pred == r.lang and 0 <= r.x.score <= 1 for r in found)
    nothing = language_id.fit(tested.limit(0))
    assert {r.x.lang_pred for r in tested.select(language_id.predict(F.col("text"), nothing).alias("x")).collect()} == {"und"}


def test_rare_languages_keep_training_rows(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 50)
    rows = [(i, "kalo mitu lomi", "aa") for i in range(3000)] + [(3000 + i, "schung erzt ungsch", "bb") for i in range(3)]
    rows += [(4000 + i, "word", f"x{i:03d}") for i in range(300)]
    languages, logs = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(languages) == 302
    assert (np.ptp(logs, axis=0) > 0).all()  # without a training row all n-grams would be equally likely


def test_toxicity_is_learned_from_words(spark):
    rng = random.Random(10)
    bad = ["vileword", "foulterm", "nastyname"]
    rows = []
    for i in range(900):
        words = invented(rng, rng.randint(5, 200))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("toxicity", F.lit("clash"))
    labels = docs.filter("doc_id < 600").select("doc_id", F.when(F.col("doc_id") != 5, F.col("toxic")).alias("toxic"))
    weights = toxicity.fit(docs, labels)
    assert len(weights) < 20_000
    kept = toxicity.without_toxic(docs.filter("doc_id >= 600"), weights)
    assert kept.columns == docs.columns
    counts = {r.toxic: r["count"] for r in kept.groupBy("toxic").count().collect()}
    assert counts.get(1, 0) <= 4 and counts[0] >= 220
    blank = table(spark, [None, "", " "]).select(toxicity.score(F.col("text"), weights).alias("s")).collect()
    assert len({r.s for r in blank}) == 1 and 0 <= blank[0].s < 0.5
    assert toxicity.fit(docs, labels.limit(0)) == {}


def test_rare_toxic_words_add_up_over_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARDS", 1)
    # Every word stands in two documents only, too few for a weight after a single round.
    rows = [(i, f"{i // 2:03d}word", i // 2 % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    scores = docs.select("toxic", toxicity.score(F.col("text"), weights).alias("s")).groupBy("toxic").agg(F.min("s"), F.max("s"))
    (_, _, clean), (_, toxic, _) = sorted(scores.collect())
    assert toxic > clean



def test_ordinary_text_with_addresses_is_left_alone():
    # Made-up sentences; none holds a real credential.
    kinds = lambda text: [kind for kind, _, _ in credentials.find_spans(text)]
    assert kinds("commit 0123456789abcdef0123 is described at https://example.org/docs") == ["hex"]
    assert kinds("Token: yes, see https://example.org/help") == []
    assert kinds("user: bob\npassword: hunter2\nhttps://db.example/x") == ["identifier", "secret", "endpoint"]
    assert kinds("login: bob\npassword: swordfish\nhttps://db.example/x") == ["identifier", "secret", "endpoint"]
