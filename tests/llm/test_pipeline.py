"""The corpus pipeline on documents built here: what each stage drops, and what is left."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from motorlake.llm.queries import tokenizer_path


def test_each_stage_drops_its_own(spark, data_root, tmp_path):
    r = random.Random(2)
    prose = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang = 'en' and length(text) > 400").select("text").head(40)
    words = sorted({w for t in prose for w in t.text.split() if w.isalpha()})
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    plain, other, item = text(120), text(90), text(40)
    near = plain.split()
    near[60] = "changed"
    docs = [(1, plain, "en"), (2, plain, "en"), (3, " ".join(near), "en"), (4, other, "en"), (5, text(30) + " " + item + " " + text(30), "en"),
            (6, "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 3, None), (7, None, "en"), (8, "", None), (9, text(3), "en")]
    tables = {"documents": spark.createDataFrame([(*d, "web") for d in docs], "doc_id long, text string, lang string, n_tokens string"),
              "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 4, 9}
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, t, _ in docs:
        if i in got:
            assert got[i].ids == tokenizer.encode(t, add_special_tokens=False).ids and got[i].n_tokens == len(got[i].ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
