"""Phrase mining and token alignment against plain versions on small made-up texts and the smallest tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from geoweave.llm import collocations, token_alignment

ODD = [None, "", " ", "  \n", "a", "A b", "a " * 900, "x" * 20000, "é ü 日本 😀", "<s> </s> <|endoftext|>", "a\u0000b", "a▁b", " lead", " x"]


# ---------------------------------------------------------------- phrases


def plain_collocations(rows, support, top, longest=4):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(own[i:i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        gone = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * a >= 80 * often[p[i:i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def some_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = ["The", "the", "of", "a", "é", "tion", "over,", "end.", "x;y", "new\nline", "tab\tbed", "one two three four five"]
    weights = [9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1, 2]
    return [(" ".join(rng.choices(vocabulary, weights, k=rng.randrange(60))), rng.choice(["en", "fr", "und", None])) for _ in range(n)]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_phrases_match_plain_counts(spark, sample):
    """Whatever the sample proposes; without a sample every length takes a pass of its own."""
    rows = some_texts(3, 300) + [(t, "en") for t in ODD]
    df = spark.createDataFrame([(t, g, "mine", 5) for t, g in rows], "text string, lang string, phrase string, n int").repartition(5)
    phrases = collocations.frequent_phrases(df, support=6, sample=sample)
    got = sorted(map(tuple, collocations.collocations(phrases, top=40).collect()))
    assert got == plain_collocations(rows, 6, 40) and len(got) > 100


def test_no_texts_have_no_phrases(spark):
    df = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(collocations.frequent_phrases(df)).collect() == []


def test_large_counts_are_exact(spark):
    """Counts whose products pass 64 bits."""
    much = 4 * 10**18
    rows = [("en", "", 0, much), ("en", "a", 1, much - 1), ("en", "b", 1, much), ("en", "a b", 2, much - 3)]
    row = collocations.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n bigint")).first()
    assert row["score"] == 2_000_000 * (much - 3) // (2 * much - 1) and row["rank"] == 1


def test_phrase_query_on_stored_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, collocations.phrase_collocations(spark, data_dir).collect())) == plain_collocations(documents, 30, 2000)


# ---------------------------------------------------------------- alignment


def plain_groups(texts):
    """Per text: ids of both sides in groups, by walking over all ends."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in texts:
        wanted = f" {text}".encode()
        a = tokenizer.encode(f" {text}", add_special_tokens=False) if text else None
        a_ids = a.ids if text else []
        a_bytes = [tokenizer.decode([i]).encode() for i in a_ids]
        if any("�" in t.decode() for t in a_bytes):  # part of a character: take the width of its string instead
            a_bytes = [b"?" * len(t) for t in a.tokens]
        b_ids = model.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b_ids for p in [model.id_to_piece(i)]]
        if not text or b"".join(b_bytes) != wanted or sum(map(len, a_bytes)) != len(wanted):
            yield []
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        common, groups = sorted(set(ends[0]) & set(ends[1])), []
        for start, end in zip([0, *common], common):
            groups.append(tuple([i for i, e in zip(ids, side) if start < e <= end] for ids, side in zip((a_ids, b_ids), ends)))
        yield groups


def expected_alignment(texts):
    groups = list(plain_groups(texts))
    links = [[(a[-1], b[-1]) for a, b in own] for own in groups]
    counts = Counter(link for own in links for link in own)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for own, link in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        yield (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(link),
               sum(counts[x] == highest[x[1]] for x in link), sum(counts[x] for x in link),
               sha256(written.encode()).hexdigest() if own else "")


def test_common_ends_match_a_set_of_ends():
    rng = np.random.default_rng(0)
    for size in [1, 2, 5] * 40 + [3000] * 10:
        last = 3 * size
        a = np.unique(np.append(rng.integers(1, last + 1, size), last))
        b = np.unique(np.append(np.where(rng.random(len(a)) < 0.9, a, rng.integers(1, last + 1, len(a))), last))
        i, j = token_alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_query_matches_the_libraries(spark, scratch_dir, data_dir):
    texts = ODD + ["zwölf Boxkämpfer", "naïve — “quotes” …", "ab" * 3000, "日本語" * 700]
    texts += [r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, links string")
    df.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = token_alignment.alignment_digests(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(expected_alignment(texts))


def test_groups_cover_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "Tokens, cut differently."]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, a_ids string")
    got = token_alignment.align_tokens(df, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert got.columns == ["doc_id", "text", "a_ids", "b_ids", "a_ends", "b_ends"]
    for row, groups in zip(got.orderBy("doc_id").collect(), plain_groups(texts)):
        cuts = [list(zip([0, *ends], ends)) for ends in (row["a_ends"], row["b_ends"])]
        assert [(row["a_ids"][a:b], row["b_ids"][c:d]) for (a, b), (c, d) in zip(*cuts)] == groups
    assert token_alignment.align_tokens(df.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
