"""The corpus jobs: each reads its table from a data folder and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.language import identify_language, learn_languages
from latentrec.llm.mixing import mix_sources
from latentrec.llm.near_duplicates import near_duplicates
from latentrec.llm.negatives import mine_hard_negatives
from latentrec.llm.ngrams import learn_ngrams, score_texts
from latentrec.llm.pages import extract_pages
from latentrec.llm.passages import remove_repeated_passages
from latentrec.llm.phrases import mine_phrases
from latentrec.llm.sharding import shard_rows
from latentrec.llm.suffixes import remove_repeated_strings
from latentrec.llm.tokens import encode_texts, tokenizer_file
from latentrec.llm.vectors import near_copies, nearest_neighbours
from latentrec.session import read_table


def _sha256_of_words(text: Column) -> Column:
    """Hex SHA-256 of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages of earlier ones: counts and a digest of the words kept."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=13)
    return cut.select("doc_id", "n_words", "n_removed", "n_spans", _sha256_of_words(F.col("text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: Jaccard similarity of 4-word shingles 0.8 or more."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), words=4, similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2 and 3 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), (1, 2, 3), most_copies=3, carried=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    sized = docs.select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("doc_id", "text").alias("key"))
    placed = shard_rows(sized, F.col("key"), 24)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown, "home_shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models of the labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of tokens and decoded text."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    decoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its group of near copies: equal label and cosine 0.93 or more."""
    found = near_copies(read_table(spark, data_dir, "embeddings"), cosine=0.93)
    return found.select("vec_id", "n_links", "component_id", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    found = extract_pages(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that start earlier: counts and a digest of the rest."""
    cut = remove_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under an n-gram model of nine tenths of them, beside what single words tell."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = learn_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("lm_score").alias("score"),
        "perplexity",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return mine_phrases(read_table(spark, data_dir, "documents").select("lang", "text"), least=100, longest=5, top=2000)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that score almost as high as the best of an anchor's own, for every hundredth vector.

    Every seventh label is moved on by one first, as if it had been given wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
