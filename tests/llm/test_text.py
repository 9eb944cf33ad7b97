"""Text operators against brute force, the tokenizer libraries and held-out labels.

All texts, addresses and numbers below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from geoweave.llm import decontaminate, hidden_markov, personal_data, pieces, simhash, token_files, toxicity

SCHEMA = "doc_id bigint, text string, n_chars bigint, score string, hits string"  # the last two clash with new columns
ODD = [None, "", " ", "  \n", "a", "A b", "a " * 5000, "x" * 20000, "é ü 日本 😀", "<s> </s>", "a\u0000b"]


def rows_of(texts):
    return [(i, t, len(t or ""), "mine", "mine") for i, t in enumerate(texts)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(1)
    vocabulary = ["the", "of", "a", "tion", "era", "ou", "été", "x1"]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (30, 12, 10, 4, 1, 25)] + ["", None]
    items += [items[0], "a " * 14]
    docs = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 120))) for _ in range(60)]
    docs += [f"{docs[0]} {items[0]}! {docs[1]}", items[1].upper(), items[2][:-3], *ODD]
    return docs, items


def expected_hits(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for i, item in enumerate(items):
        w = words(item)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for p in range(len(own) - size + 1):
                if own[p:p + size] == w[k:k + size]:
                    hit.update(range(p, p + size))
                    found.add(i)
    return len(own), hit, found


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_passages_match_brute_force(spark, passages, block_chars):
    docs, items = passages
    df = spark.createDataFrame(rows_of(docs), SCHEMA)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = decontaminate.find_passages(df, bench, keep=["doc_id"], block_chars=block_chars).collect()
    assert len(got) == len(docs)
    for row in got:
        n, hit, found = expected_hits(docs[row["doc_id"]], items)
        assert row["n_words"] == n
        assert {p for run in row["hits"] for p in range(run["start"], run["end"])} == hit
        assert row["items"] == sorted(found)
        assert (row["longest"] > 0) == bool(hit)


def test_only_clean_documents_stay(spark, passages):
    docs, items = passages
    df = spark.createDataFrame(rows_of(docs), SCHEMA)
    bench = spark.createDataFrame([(0, items[0]), (None, items[1])], "item_id bigint, text string")
    left = decontaminate.remove_contaminated(df, bench)
    assert left.columns == df.columns
    clean = {i for i, t in enumerate(docs) if not expected_hits(t, [items[0], items[1]])[1]}
    assert {r["doc_id"] for r in left.collect()} == clean and 0 < len(clean) < len(docs)
    assert decontaminate.remove_contaminated(df, bench.limit(0)).count() == len(docs)
    assert decontaminate.remove_contaminated(df.limit(0), bench).count() == 0


def test_longest_match_counts_words(spark):
    item = [f"w{k}" for k in range(40)]
    df = spark.createDataFrame([(1, "x " + " ".join(item[5:28]) + " y")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert decontaminate.find_passages(df, bench).first()["longest"] == 23


def test_held_out_labels_of_stored_documents(spark):
    """Most toxic texts are found and few others, by a model that has not seen their labels."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.toxicity_scores(spark, base)
    rows = got.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out and toxic is not null").collect()
    assert got.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got.collect())
    found = [np.mean([r["predicted"] for r in rows if r["toxic"] == label]) for label in (0, 1)]
    assert found[0] < 0.03 and found[1] >= 0.9


def test_toxicity_generalises_to_unseen_spellings(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(400)]
    ends = ["", "s", "ed", "ing", "er", "ish", "y"]

    def text(toxic, endings):
        own = rng.choices(plain, k=rng.randrange(5, 80))
        if toxic:
            own.insert(rng.randrange(len(own)), rng.choice(["grufflek", "zwobbit"]) + rng.choice(endings))
        return " ".join(own)

    labels = [int(k % 3 == 0) for k in range(600)]
    df = spark.createDataFrame(rows_of([text(y, ends[:4]) for y in labels]), SCHEMA)
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(df, known)
    fresh = [text(k % 2, ends[4:]) for k in range(200)]
    scores = model.texts(pa.array(fresh))
    assert np.mean((scores >= 0.5) == (np.arange(200) % 2 == 1)) > 0.95
    unseen = [" ".join(str(rng.randrange(10**7)) for _ in range(20_000)),
              " ".join("".join(rng.choices("bcdghjkpqvwxyz", k=9)) for _ in range(20_000))]
    code = "for key, value in table.items():\n    if value is None or key in seen:\n        raise ValueError(f'no {key}')\n"
    unseen += [code, code * 3000, " ".join(f"{n}\t{n * n}\n" for n in range(20_000))]
    assert (model.texts(pa.array(unseen)) < 0.5).all()  # clean, however long
    insult = " ".join([*rng.choices(plain, k=20_000), "grufflek", "zwobbits"])
    assert model.texts(pa.array([insult]))[0] >= 0.5  # two words among many
    out = toxicity.score(spark.createDataFrame(rows_of(ODD), SCHEMA), model)
    assert out.columns == ["doc_id", "text", "n_chars", "hits", "score"]
    assert all(0 <= r["score"] <= 1 for r in out.collect())


def test_toxicity_without_labels(spark):
    df = spark.createDataFrame(rows_of(ODD), SCHEMA)
    model = toxicity.fit(df, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r["score"] < 0.01 for r in toxicity.score(df, model).collect()} == {True}


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ODD + ["-" * 700 + " " + "x=y" * 90, " " * 300, "▁a▁▁b"]
    texts += ["".join(rng.choices("ab é<▁ \n0123thein=-", k=rng.randrange(200))) for _ in range(300)]
    ids, first = pieces.load(path).encode(pa.array(texts))
    raw, rows = pieces.load(path).decode(ids, first)
    for k, text in enumerate(texts):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[first[k]:first[k + 1]].tolist() == expected
        assert raw[rows[k]:rows[k + 1]].tobytes().decode() == library.decode(expected)


def test_pieces_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    df = spark.createDataFrame(rows_of(ODD), SCHEMA)
    back = pieces.decode(pieces.encode(df, path), path).collect()
    assert len(back) == len(ODD) and all(r["decoded"] == (r["text"] or "") for r in back)


def test_hashes_equal_the_library():
    rng = np.random.default_rng(4)
    raw = rng.integers(0, 256, 3000).astype(np.uint8)
    starts = rng.integers(0, 2000, 1500)
    ends = starts + rng.integers(0, 900, 1500)
    with np.errstate(over="ignore"):
        got = simhash.hash_ranges(raw, starts, ends)
    assert got.tolist() == [xxhash.xxh64_intdigest(raw[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k:k + 3]).encode(), 42) for k in range(max(1, len(own) - 2))] if own else []
    return sum((2 * sum(h >> j & 1 for h in hashes) > len(hashes)) << j for j in range(64))


def test_fingerprints_match_brute_force():
    texts = ODD[:6] + ODD[7:] + ["One two  three\tfour", "one two", "à b c " * 50]
    assert simhash.fingerprints_of(pa.array(texts)).tolist() == [fingerprint(t) for t in texts]


def groups_by_brute_force(prints, most):
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= most) for p in prints]
        if new == group:
            break
        group = new
    return group


@pytest.mark.parametrize("most, crowded", [(2, 32), (2, 2), (1, 2), (3, 32)])
def test_groups_match_brute_force(spark, monkeypatch, most, crowded):
    monkeypatch.setattr(simhash, "MOST_IN_BUCKET", crowded)
    rng = random.Random(5)
    prints = []
    for size in (1, 1, 2, 5, 40, 60):
        centre = rng.getrandbits(64)
        for _ in range(size):
            prints.append(centre)
            for _ in range(rng.randrange(4)):
                prints[-1] ^= 1 << rng.randrange(64)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, fingerprint bigint")
    got = {r["fingerprint"]: r["component_id"] for r in simhash.group_near_duplicates(df, most=most).collect()}
    assert [got[p] for p in signed] == groups_by_brute_force(prints, most)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"word{k}" for k in range(3000))
    texts = [long, long, long.replace("word1500 ", "other "), "something else entirely here", None, "", " "]
    rows = rows_of(texts) + [(None, long, 0, "", ""), (0, long, 0, "", ""), (3, "something else entirely here", 0, "", "")]
    left = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 3, 4]
    assert simhash.keep_one_of_each(left.limit(0)).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def sure_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for k, c in enumerate(d[::-1])) % 10 == 0
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


def test_personal_data_matches_plain_patterns():
    rng = random.Random(6)
    texts = ["".join(rng.choices("a.@-1209+ ()_%b", k=rng.randrange(150))) for _ in range(3000)]
    texts += ["".join(rng.choices("0123456789 -..", k=60)) for _ in range(3000)]
    for text in texts:
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in personal_data.SURE] == sure_spans(text)


def test_context_decides_on_weaker_kinds():
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)]
    assert kinds("call me: 555 010 0199") == ["local_phone"] and kinds("it is 555 010 0199") == []
    assert kinds("account GB82 WEST 1234 5698 7654 32") == ["iban"] and kinds("account GB83 WEST 1234 5698 7654 32") == []


@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " 12345", ", 7", " GB82 WEST 1234 5698 7654 32"])
def test_accounts_end_at_their_length(after):
    number = "DE89 3704 0044 0532 0130 00"  # a published sample number
    second = " <IBAN>" if "GB82" in after else after
    assert personal_data.redact(f"account AB12 {number}{after}") == f"account AB12 <IBAN>{second}"


def test_redaction_changes_text_and_length(spark):
    texts = ["write to a.b@mail.example.com or +1 (555) 010-0199", "nothing", None, ""]
    out = personal_data.remove_personal_data(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert out.columns == ["doc_id", "text", "n_chars", "score", "hits"]
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in out.collect()}
    assert got == {0: ("write to <EMAIL> or <PHONE>", 27), 1: ("nothing", 7), 2: (None, None), 3: ("", 0)}


def test_text_probabilities(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT", 20)
    rng = random.Random(7)
    languages = [[f"{c}{k}" for k in range(60)] for c in "xyz"]
    texts = [" ".join(rng.choices(rng.choice(languages), range(60, 0, -1), k=rng.randrange(60))) for _ in range(300)] + ODD
    df = spark.createDataFrame(rows_of(texts), SCHEMA)
    training = df.filter("doc_id % 3 > 0")
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["\n"]
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in split(t))
    total = sum(counts.values())
    per_word = math.log10(total + len(counts) + 1)
    ours = base = 0
    for row in hidden_markov.score(df, training).collect():
        own = split(texts[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(w in counts for w in own)
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - per_word for w in own))
        if row["doc_id"] % 3 == 0 and row["doc_id"] < 300:
            ours, base = ours + row["score"], base + row["base_score"]
    assert ours > base  # closer to texts that it has not seen
    assert hidden_markov.score(df, training.limit(0)).filter("n_known > 0").count() == 0


def test_training_weighs_all_texts_alike(spark):
    texts = ["one two three four"] * 30 + ["zebra " * 500, "zebra two", "one two"]
    found = []
    for long in range(4):  # the key of the long text must not matter
        keys = [long if k == 30 else 10 + k for k in range(len(texts))]
        df = spark.createDataFrame(list(zip(keys, texts)), "doc_id bigint, text string").coalesce(1)
        rows = {r["doc_id"]: r["score"] for r in hidden_markov.score(df, df).collect()}
        found.append([rows[k] for k in keys])
    assert np.allclose(found, found[0], rtol=1e-4)


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(8)
    k = hidden_markov.STATES
    model = hidden_markov.Markov(*(x / x.sum(-1, keepdims=True) for x in (rng.random(k), rng.random((k, k)))), rng.random((3, k)))
    model.write /= model.write.sum(0)
    total = 0.0
    for text in np.ndindex(3, 3, 3):  # the probabilities of all texts of one length add up to 1
        state = model.start * model.write[text[0]]
        for symbol in text[1:]:
            state = (state @ model.move) * model.write[symbol]
        scale, _ = model.forward(*hidden_markov.time_major(np.array(text), np.array([0, 3]))[:2])
        assert np.prod(scale) == pytest.approx(state.sum())
        total += np.prod(scale)
    assert total == pytest.approx(1)
    start, moves, written = model.expected(*hidden_markov.time_major(np.array([0, 1, 2, 1, 1]), np.array([0, 3, 5]))[:2])
    assert (start.sum(), moves.sum(), written.sum()) == pytest.approx((2, 3, 5))


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    rows = [(9 - i, t, 0, "", "") for i, t in enumerate(ODD[:9])] + [(None, "no key", 0, "", ""), (3, "same key", 0, "", "")]
    parts = token_files.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch_dir, path)
    got = sorted(token_files.read_tokens(parts).collect(), key=lambda r: r["start"])
    keys = [r["doc_id"] for r in got]
    assert keys == [None, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    library = token_files.load(path)
    texts = {}
    for key, text, *_ in rows:
        texts.setdefault(key, []).append([*library.encode(text or "", add_special_tokens=False).ids, 0])
    at = 0
    for row in got:
        assert row["start"] == at and row["n_tokens"] == len(row["ids"]) and row["ids"] in texts[row["doc_id"]]
        at += row["n_tokens"]
    assert token_files.read_tokens(token_files.write_tokens(
        spark.createDataFrame([], SCHEMA), scratch_dir + "/none", path)).count() == 0


def test_token_files_need_a_mounted_folder():
    with pytest.raises(ValueError):
        token_files.mounted("s3://bucket/tokens")
    assert token_files.mounted("file:///data/x") == token_files.mounted("file:/data/x") == "/data/x"


def test_leak_digest(spark, scratch_dir):
    text = " ".join(f"w{k}" for k in range(12))
    for name, key in (("documents", "doc_id"), ("benchmark", "item_id")):
        spark.createDataFrame([(12, text), (5, text)], f"{key} bigint, text string").write.parquet(f"{scratch_dir}/{name}.parquet")
    row = decontaminate.benchmark_leaks(spark, scratch_dir).first()
    assert row["items_sha256"] == hashlib.sha256(b"12,5").hexdigest() and row["n_hit"] == 12 and row["contaminated"]
