"""All stages of preparing a corpus, on small tables.  The texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_words string, copies string, kept string"


def sentence(seed: int, n: int) -> str:
    words = "the river runs past old mills while people walk along its banks and talk about weather news or bread".split()
    return " ".join(words[(seed * 31 + i * i * 7 + i * seed) % len(words)] + ("" if i % 5 else f" {words[(i + seed) % 19]}s") for i in range(n))


def rows():
    texts = [sentence(i, 60 + i) for i in range(60)]
    texts += [texts[3], texts[4] + " end", None, "", " \n", "12 34"]
    return [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), f"own {i}", "own", None, "own") for i, t in enumerate(texts)]


def test_stages_keep_a_tables_own_columns(spark, tmp_path):
    docs = spark.createDataFrame(rows(), SCHEMA)
    known = {r[0]: r for r in rows()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = kept.collect()
        assert found and all((r["size"], r["n_words"], r["copies"], r["kept"]) == known[r["doc_id"]][5:] for r in found), name


def test_from_documents_to_tokens(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/some/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert found and not {r["doc_id"] for r in found} & {60, 61, 62, 63, 64, 65}
    for r in found:
        assert r["n_tokens"] == len(r["token_ids"]) and own.decode(r["token_ids"], skip_special_tokens=False) == r["decoded_text"]


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).where(F.lit(False)).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
