"""Encoding through distinct words against the tokenizer itself, and decoding back."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from motorlake.llm import bpe
from motorlake.llm.queries import tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path()


def encoded(spark, path, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in bpe.encode(docs, path, blocks=3, decoded=True).collect()}


def test_matches_the_tokenizer_on_odd_texts(spark, path):
    # Made-up texts of signs that are hard to split: contractions, digits, marks, spaces, special tokens.
    signs = "aAbZ'sStTrReEvVlLdDmM  \t\n\r\x0b\x1c\x1f\x85\xa0　​.,!?_-01²½٣éÉİıΣςÅÅ中ﬁ😀👍🏽ͅ\x00Ⅳⓐ\U000F0000"
    r = random.Random(5)
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 30))) for _ in range(600)]
    texts += ["<|endoftext|>", "a<|endoftext|>b<|startoftext|>", "<|ENDOFTEXT|> don't'll''s", None, "", " \n ", "ab " * 40000, "x" * 3000]
    texts += texts[:5]
    tok = Tokenizer.from_file(path)
    got = encoded(spark, path, texts)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = tok.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == want, repr(t)
        assert got[i].decoded == tok.decode(want, skip_special_tokens=False)


def test_decoding_skips_unknown_ids_and_nulls(spark, path):
    df = spark.createDataFrame([(1, [5, 49407, 99999, -1, 7], "x"), (2, [], None), (3, None, None)],
                               "doc_id long, ids array<int>, other string")
    got = {r.doc_id: r.decoded for r in bpe.decode(df, path).collect()}
    want = Tokenizer.from_file(path).decode([5, 49407, 7], skip_special_tokens=False)
    assert got == {1: want, 2: "", 3: ""}


def test_empty_table_and_clashing_columns(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, path, blocks=2).collect() == []
    docs = spark.createDataFrame([(None, "the cat", "b", "i"), (1, "the dog", "b", "i")],
                                 "doc_id long, text string, block string, ids string")
    assert sorted(len(r.ids) for r in bpe.encode(docs, path, blocks=2).collect()) == [2, 2]


def test_blocks_follow_the_size_of_the_texts(spark, path, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(bpe, "BLOCKS_PER_WORD", 4)
    dealt = []
    monkeypatch.setattr(bpe, "blocks_for", lambda n, own=bpe.blocks_for: dealt.append((n, own(n))) or own(n))
    # Rows without an id are spread by their texts, and words that many blocks share keep their ids.
    texts = [f"the cat number {i} saw the dog" for i in range(900)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = sorted(r.ids for r in bpe.encode(docs, path).collect())
    size = sum(map(len, texts))
    assert dealt == [(size, -(-size // 1000))]
    tok = Tokenizer.from_file(path)
    assert got == sorted(tok.encode(t, add_special_tokens=False).ids for t in texts)


def looked_up(known, texts, specials):
    hashes, spell, number, bounds = bpe.hashed_words(texts, specials)
    return bpe.place_ids(number, bounds, *known.look_up(hashes, spell)).to_pylist()


def test_known_words_are_encoded_once(path, monkeypatch):
    spec, tok = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    specials, asked = bpe.load_tokenizer(spec)[1], []
    monkeypatch.setattr(bpe, "encode_words", lambda words, s, own=bpe.encode_words: asked.extend(words) or own(words, s))
    known = bpe.KnownWords(spec)
    # Made-up texts; U+F0000 is also the first sign that may stand for a special token while a text is cut.
    for texts in (["the cat", "", "a<|endoftext|>cat"], ["\U000F0000 the dog"], ["<|startoftext|>the\U000F0000<|endoftext|> dog's"]):
        assert looked_up(known, texts, specials) == [tok.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(asked) == sorted(["the", "cat", "a", "<|endoftext|>", "\U000F0000", "dog", "<|startoftext|>", "'s"])
    few = bpe.KnownWords(spec, most=1)
    for texts in (["the cat saw"], ["the dog"], ["cat"]):
        assert looked_up(few, texts, specials) == [tok.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_of_two_tokenizers(path, tmp_path):
    with open(path, encoding="utf-8") as f:
        other = json.load(f)
    vocab = other["model"]["vocab"]
    vocab["cat</w>"], vocab["dog</w>"] = vocab["dog</w>"], vocab["cat</w>"]
    (tmp_path / "other.json").write_text(json.dumps(other), encoding="utf-8")
    ids = [looked_up(bpe.known_words(bpe.read_tokenizer(str(p))), ["cat dog"], {})[0] for p in (path, tmp_path / "other.json")]
    assert ids[0] == ids[1][::-1] != ids[1]


def test_refuses_other_tokenizers():
    with pytest.raises(ValueError):
        bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
