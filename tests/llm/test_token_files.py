"""Token files: exact round trip, order and the packing of ranks."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorlake.llm.queries import tokenizer_path
from motorlake.llm.token_files import (pack_ranks, rank_ids, read_token_files, tokenize_in_order, unpack_ranks,
                                       write_token_files)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=9), max_size=6))
def test_ranks_survive_packing(docs):
    ranks = np.array([r for d in docs for r in d], np.int64)
    counts = np.array([len(d) for d in docs], np.int64)
    control, controls, data, cuts = pack_ranks(ranks, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
    assert len(controls) == len(cuts) == len(docs) + 1
    assert unpack_ranks(control, data, counts).tolist() == ranks.tolist()


def test_documents_come_back_in_order(spark, tmp_path):
    path = tokenizer_path()
    texts = {9: "the cat", 2: None, 5: "", 7: "dog " * 60_000, 1: "It's 10 <|endoftext|> ok", 30: "é!"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, shard int")
    write_token_files(docs, str(tmp_path / "t"), path, end_id=1, shards=3)
    tok, start = Tokenizer.from_file(path), 0
    rows = sorted(read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted(texts)
    for r in rows:
        want = tok.encode(texts[r.id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want)
        start += len(want)


def test_ids_are_counted_while_texts_are_encoded(spark):
    docs = spark.createDataFrame([(i, "the cat the dog") for i in range(7)] + [(None, None)], "doc_id long, text string")
    rows = tokenize_in_order(docs, tokenizer_path(), end_id=70_000, shards=3)
    tokens = [i for r in rows.where("uses IS NULL").collect() for i in np.frombuffer(r.ids, "<u4").tolist()]
    ranks = {r.id: r["rank"] for r in rank_ids(rows.where("uses IS NOT NULL")).collect()}
    assert len(tokens) == 4 * 7 + 8
    assert ranks == {i: k for k, i in enumerate(sorted(set(tokens), key=lambda i: (-tokens.count(i), i)))}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "t"), tokenizer_path(), end_id=1, shards=2)
    assert read_token_files(spark, str(tmp_path / "t")).collect() == []
