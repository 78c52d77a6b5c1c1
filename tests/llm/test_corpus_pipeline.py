"""The stages of the corpus pipeline. All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest
from sentencepiece import SentencePieceProcessor

from spendstate.llm.jobs import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(rng, words=60):
    return " ".join("".join(rng.choices(["lo", "mi", "ra", "ten", "su"], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    found = {n: text(rng) for n in range(30)}
    item = text(rng, 20)
    found |= {
        30: found[0].replace(" ", "  ", 1),  # a copy but for a space
        31: f"{text(rng)}\n{text(rng, 9)}",
        33: f"{text(rng, 30)} {item}",  # a benchmark passage
        34: None,
        35: "",
        36: "Это другой язык",
    }
    found[32] = f"{text(rng)}\n{found[31].split(chr(10))[1]}"  # repeats a line of 31
    return found, item


def test_stages_take_effect_in_order(spark, scratch, texts):
    documents, item = texts
    rows = [(n, t, "aa" if n < 30 else None, "s", 1) for n, t in documents.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(30), 31, 32}
    assert found[31]["text"] == documents[31]
    assert found[32]["text"] == documents[32].split("\n")[0]
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert found[7]["piece_ids"] == processor.encode(documents[7])


def test_every_stage_takes_an_empty_table_and_odd_rows(spark, scratch):
    spark.createDataFrame([(1, "one two three")], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, "Other words here too", None, None, None), (5, "Other words here", "aa", None, 1), (5, "Other words here", "aa", None, 1)]
    odd = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), scratch).count() == 0, name
        kept = stage(spark, odd, scratch)
        assert kept.count() == 3, name
        assert name == "encoding" or kept.columns == odd.columns
