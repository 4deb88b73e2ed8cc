"""From raw documents to token sequences: the stages of preparing a training corpus.

Each stage takes the documents that the one before kept and returns documents of
the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.language import identify_language, learn_languages
from latentrec.llm.mixing import mix_sources
from latentrec.llm.near_duplicates import near_duplicates
from latentrec.llm.passages import remove_repeated_passages
from latentrec.llm.tokens import encode_texts, tokenizer_file
from latentrec.session import materialize, read_table


#: The columns that the stages read; all others travel in one, where no working column can replace them.
READ = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    others = [name for name in docs.columns if name not in READ]
    return docs.select(*READ, *([F.struct(*others).alias("others")] if others else []))


def _whole(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(name if name in READ else F.col("others").getField(name).alias(name) for name in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit none of the languages that the labelled ones are in, and those without letters."""
    return _whole(identify_language(_apart(docs), learn_languages(docs)).where("lang_accepted"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return _whole(near_duplicates(_apart(docs), words=5, similarity=0.8).where("kept"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = remove_repeated_passages(_apart(docs)).where("n_removed = 0 or n_removed < n_words")
    return _whole(cut, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    mixed = mix_sources(_apart(docs)).where("copies > 0")
    return _whole(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens, and the text that they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    tokens = encode_texts(docs, tokenizer, decoded=True).select("doc_id", "lang", "source", "token_ids", "decoded_text")
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
