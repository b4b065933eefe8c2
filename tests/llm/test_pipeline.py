"""The corpus pipeline on small corpora that the tests build."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from vaultweave.llm import pieces

SCHEMA = "doc_id long, rating string, text string, repeats int, n_chars long"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def _write(spark, folder, texts, items):
    # Extra columns are named like the operators' own ones.
    rows = [(k, f"r{k}", t, k, len(t or "")) for k, t in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    passage, item, base = _prose(1, 60), _prose(2, 30), _prose(3, 400)
    near = base.replace(base.split()[200], "changed", 1)
    menu = "Home | News | Sport | Contact | About"
    texts = [
        (1, f"{_prose(4, 100)}\n{menu}"),
        (2, base), (3, near), (4, base), (4, base),
        (5, f"{_prose(5, 100)} {passage} {_prose(6, 100)}"), (6, f"{_prose(7, 300)} {passage}"),
        (7, f"{_prose(8, 500)} {item} {_prose(9, 500)}"),
        (8, None), (9, ""), (10, "too short"), (11, "same words " * 100),
        (12, _prose(10, 200)),
    ]
    _write(spark, tmp_path, texts, [(1, item), (2, None)])
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "rating", "text", "repeats", "n_chars", "ids"]
    got = {r.doc_id: r for r in out.collect()}
    assert sorted(got) == [1, 2, 5, 6, 12]
    assert got[1].text == _prose(4, 100) and got[2].text == base and got[12].text == _prose(10, 200)
    assert passage not in got[5].text and got[5].text.startswith(_prose(5, 99)) and passage not in got[6].text
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for k, r in got.items():
        assert (r.rating, r.repeats, r.n_chars, r.ids) == (f"r{k}", k, len(r.text), library.encode(r.text))


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_nothing_to_keep(spark, tmp_path, texts):
    _write(spark, tmp_path, texts, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
