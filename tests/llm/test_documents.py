"""Operators on documents, against plain statements of the same rules.  All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import time
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from latentrec.llm import arrays, suffixes
from latentrec.llm.components import connected_components
from latentrec.llm.language import _fitted, _WordCosts, identify_language, learn_languages
from latentrec.llm.mixing import mix_sources
from latentrec.llm.near_duplicates import least_agreeing, near_duplicates
from latentrec.llm.pages import main_text
from latentrec.llm.passages import remove_repeated_passages
from latentrec.llm.sharding import ring, shard_rows
from latentrec.llm.suffixes import remove_repeated_strings
from latentrec.llm.tokens import _ChunkEncoder, decode_tokens, encode_texts, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def long_text(seed: int, n: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 1009}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, repeated, and a clashing column."""
    base = long_text(1)
    rows = [
        (1, base, "en", "a", "x"), (2, base, "en", "a", None), (3, base.upper(), "en", "b", "x"),
        (4, base + " tail", "en", "b", "x"), (5, long_text(2), "en", None, "x"), (6, None, None, "a", "x"),
        (7, "", "en", "a", "x"), (8, " \n\t ", "en", "c", "x"), (9, "one two", "en", "c", "x"), (10, "One  two", "en", "c", "x"),
        (11, long_text(3, 30) + "\n" + base[60:260] + "\n" + long_text(4, 30), "en", "a", "x"),
        (12, "é " * 80 + "ü", "fr", "a", "x"), (13, long_text(5, 5_000), "en", "a", "x"),
        (14, long_text(6), "en", "a", "x"), (14, long_text(6), "en", "a", "x"), (None, base, "en", "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def numbered(docs):
    """Rows with an id, each id once."""
    return {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_are_those_of_all_pairs(docs):
    sets = {i: shingles(t, 4) for i, t in numbered(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs, words=4).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id) if r.doc_id else (0, None, True)
        assert (r.n_shingles, r.component_id, r.kept) == expected


def test_pairs_that_agree_everywhere_always_stay():
    assert all(least_agreeing(n, 0.8) < 0.8 * n for n in (32, 64, 96, 128))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: c for i, c in found.items() if i != c} == {i: 0 if i < 100 else 100 for i in [*range(1, 41), *range(101, 130)]}


def test_repeated_passages(docs):
    first: dict[tuple[str, ...], int] = {}
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, text in sorted(numbered(docs).items()):
        words = WORD.findall(text or "")
        gone = set()
        for a in range(len(words) - 12):
            if first.setdefault(tuple(words[a : a + 13]), i) < i:
                gone.update(range(a, a + 13))
        assert WORD.findall(rows[i].text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert gone or rows[i].text == text


def test_repeated_strings(docs):
    seen: set[bytes] = set()
    rows = {r.doc_id: r for r in remove_repeated_strings(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    for i, text in sorted(numbered(docs).items()):
        data, gone = (text or "").encode(), set()
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(data[a : a + 100])
        assert bytes(rows[i].kept_bytes) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_mix_keeps_near_its_targets(spark):
    rows = [(i, long_text(i, 20 + i % 50), None, "hot" if i % 2 else f"s{i % 5}" if i % 3 else None, "") for i in range(3_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table).collect()
    assert len(mixed) == len(rows)
    assert {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in mix_sources(table).collect()}
    taken, target = Counter(), {}
    for r in mixed:
        assert r["size"] == len(WORD.findall(r.text)) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert all(abs(taken[s] - t) <= 140 for s, t in target.items())


def test_shards_are_even_and_gapless(spark):
    table = spark.range(5_003).withColumn("shard", F.lit("own column"))
    rows = shard_rows(table, F.xxhash64("id"), 24).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 5_003 and {len(s) for s in slots.values()} == {208, 209}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_shard_more_takes_cells_only_into_itself():
    before, after = ring(24), ring(25)
    assert set(after[before != after]) == {24}


def test_language_of_held_out_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    models = learn_languages(table.where(~held_out))
    rows = identify_language(table.where(held_out), models).collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.lang_accepted for r in rows) >= 0.99 * len(rows)
    odd = identify_language(spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "qzxj" * 500)], "id long, text string"), models)
    assert [(r.lang_pred == "und", r.lang_accepted) for r in odd.orderBy("id").collect()] == [(True, False)] * 3 + [(False, False)]
    # Long texts, put together from shorter ones: one language alone, and with a tenth in another.
    of = {lang: " ".join(r.text for r in table.where(held_out & (F.col("lang") == lang)).collect()) for lang in ("en", "fr")}
    english = (of["en"] * (1 + 900_000 // len(of["en"])))[:900_000]
    french = (of["fr"] * (1 + 100_000 // len(of["fr"])))[:100_000]
    long = identify_language(spark.createDataFrame([(english,), (english + " " + french,)], "text string"), models)
    assert [(r.lang_pred, r.lang_accepted) for r in long.collect()] == [("en", True)] * 2


def test_many_new_words_are_scored_in_little_memory():
    models = _fitted({"aa": Counter(["some", "words"]), "bb": Counter(["and", "others"])})
    text = " ".join(np.base_repr(i * 7919, 26).translate({48 + d: 113 + d for d in range(10)}) for i in range(60_000))
    (block,) = arrays.blocks(pa.array([text]))
    tracemalloc.start()
    try:
        _WordCosts(models).summed(block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40e6, peak


def test_a_language_of_copies_is_learnt_like_any_other(spark):
    copies = spark.range(20_000).select(F.lit("copied words of one language").alias("text"), F.lit("aa").alias("lang"))
    others = spark.createDataFrame([(long_text(i), "bb") for i in range(10)], "text string, lang string")
    models = learn_languages(copies.union(others))
    assert models.languages == ["aa", "bb"]


def test_tokens_are_those_of_the_tokenizer(docs, spark):
    description = tokenizer_file("word_bpe_49k.json")
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    extra = spark.createDataFrame([(20, "It's  CAFÉ́ x <|endoftext|> 12,5 ́a", "", "", "")], SCHEMA)
    stored = decode_tokens(encode_texts(docs.union(extra), description), description)
    for r in stored.union(encode_texts(docs.union(extra), description, decoded=True)).collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded_text) == (ids, own.decode(ids, skip_special_tokens=False))


def test_each_word_is_encoded_once_where_tokens_end_at_white_space():
    encoder = _ChunkEncoder(tokenizer_file("word_bpe_49k.json"), chunk_words=4)
    given = []

    class Counting:
        def encode_batch_fast(self, texts, add_special_tokens):
            given.extend(texts)
            return own.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    own, encoder.tokenizer = encoder.tokenizer, Counting()
    words = [f"Word{i * i % 97}'s" for i in range(2_000)]
    texts = [" \n".join(words[i:]) + " " for i in range(0, 2_000, 100)]
    for block in arrays.blocks(pa.array([*texts, None, " "]), 4_000):
        ids, bounds = encoder.encoded(block)
        rows = [texts[i] if i < len(texts) else "" for i in range(block.first, block.first + len(bounds) - 1)]
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [own.encode(t, add_special_tokens=False).ids for t in rows]
    assert sorted(given) == sorted(set(words))


@pytest.mark.parametrize("chunk_words", [1, 4, 64])
def test_joins_that_change_tokens_are_repaired(docs, spark, chunk_words):
    """One tokenizer keeps white space, the other has merges across it that hold for some pairs of words alone."""
    across = {"a": 0, "b": 1, "c": 2, " ": 3, "b ": 4, "b c": 5}
    merging = Tokenizer(BPE(vocab=across, merges=[("b", " "), ("b ", "c")])).to_str()
    short = spark.createDataFrame([(i, " ".join("abc"[(i * j * j + j) % 3] * (1 + j % 2) for j in range(40)), "", "", "") for i in range(30)], SCHEMA)
    for table, description in ((docs, tokenizer_file("byte_bpe_50k.json")), (short, merging)):
        own = Tokenizer.from_str(description)
        for r in encode_texts(table, description, chunk_words=chunk_words).collect():
            assert r.token_ids == own.encode(r.text or "", add_special_tokens=False).ids


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home, menu</a></nav>
      <div class="cookie-notice">We use cookies, many of them.</div>
      <article><h1>A title</h1><p>First&nbsp;<b>part</b>, of &lt;some&gt; length.<p>Second   part, which goes on for a while.</article>
      <section id="comments"><p>Great article, thanks a lot!</p></section><footer>&copy; someone</footer><script>"<p>x</p>"</script>"""
    assert main_text(page) == "A title First part, of <some> length. Second part, which goes on for a while."
    assert main_text("") == main_text("<nav>only a menu") == ""


ARTICLE = "<h1>A title</h1><p>The lead.</p><div>" + "<p>A paragraph, which goes on for a while, as they do.</p>" * 8 + "</div><blockquote>A quotation.</blockquote>"


def test_all_parts_of_an_article_stay():
    whole = " ".join(re.sub("<[^>]*>", " ", ARTICLE).split())
    menu = '<div class="main-menu"><a href="/">Home</a></div>'
    assert main_text(f"<body>{menu}<article>{ARTICLE}</article></body>") == whole
    for names in ("content has-sidebar", "no-sidebar", "post comments-open", "with-header", "sidebar"):
        assert main_text(f'<body>{menu}<div class="{names}"><article class="{names}">{ARTICLE}</article></div></body>') == whole
    assert main_text(f"<body><form>{menu}<main>{ARTICLE}</main></form></body>") == whole
    assert "A paragraph" in main_text(f"<body><form>{menu}<div>{ARTICLE}</div></form></body>")
    comments = '<section id="comments"><article>I agree, with every single word.</article></section>'
    assert main_text(f"<body><main><article>{ARTICLE}</article>{comments * 40}</main></body>") == whole


def test_ratios_find_an_article_without_names():
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(9)) + "</ul>"
    body = "<h2>A title</h2>" + "<p>A paragraph, which goes on for a while, as paragraphs do. It has two sentences, at least.</p>" * 4
    whole = " ".join(re.sub("<[^>]*>", " ", body).split())
    assert main_text(f"<body>{menu}<section>{body}</section><div>Copyright of someone</div></body>") == whole
    assert main_text(f"<body>{menu}<div><div>{body}</div></div>{menu}</body>") == whole


def test_malformed_tags_leave_no_markup_and_take_linear_time():
    assert main_text('<p title="5" tall">Hello') == main_text("<p title='>' x=\">Hello") == "Hello"
    begun = time.process_time()
    for unclosed in ("<a ", "<div>", "<div>x", "<!", '<p a="'):
        main_text(unclosed * (500_000 // len(unclosed)))
    assert time.process_time() - begun < 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    description = tokenizer_file("word_bpe_49k.json")
    for found in (
        near_duplicates(none), remove_repeated_passages(none), remove_repeated_strings(none), mix_sources(none),
        shard_rows(none, F.xxhash64("doc_id"), 3), encode_texts(none, description),
    ):
        assert found.count() == 0


def test_a_passage_of_many_documents_is_sent_once_by_a_task():
    passage = " ".join(f"p{i * i % 997}" for i in range(60))
    texts = [f"{long_text(i, 30)} {passage if i % 3 == 0 else ''} {long_text(900 + i, 30)}" for i in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), pa.array(texts)], ["owner", "text"])
    dealt = pa.Table.from_batches(suffixes._deal(iter([batch]), 100, np.array([b"m"], "S16")))
    sent = [zstandard.ZstdDecompressor().decompress(t.as_py()) for t in dealt["text"]]
    # What stands in the middle of the passage, away from the texts around it.
    assert sum(t.count(b"p900 p961 p27") for t in sent) <= 8 and any(p < 0 for p in dealt["part"].to_pylist())


def test_without_labelled_texts_no_language_is_known(spark, docs):
    models = learn_languages(docs.where("false"))
    found = identify_language(docs, models).select("lang_pred", "lang_score", "lang_accepted").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0, False)]


@pytest.mark.parametrize("places", [suffixes.HASHED, 50])
def test_strings_have_their_lowest_place_as_anchor_wherever_they_stand(places, monkeypatch):
    monkeypatch.setattr(suffixes, "HASHED", places)
    passage = np.random.default_rng(1).integers(97, 123, 400, np.uint8).tobytes().decode()
    found = []
    for texts in ([passage], ["x" * 333, "some words ahead " + passage + " and after"]):
        (block,) = arrays.blocks(pa.array(texts))
        at = block.data.tobytes().index(passage.encode())
        anchors, firsts, lasts = suffixes._anchors(block, 100)
        each = {s - at: a - at for a, b, c in zip(anchors, firsts, lasts, strict=True) for s in range(b, c + 1)}
        found.append([each[i] for i in range(301)])
        assert all(i <= each[i] <= i + 100 - suffixes.ANCHOR for i in range(301))
    assert found[0] == found[1]


def test_spans_of_many_texts_are_joined_at_once():
    spans = suffixes._spans(np.array([7, 3, 7, 3, 7, 9]), np.array([50, 0, 0, 120, 100, 0]), np.array([150, 100, 50, 220, 210, 100]))
    assert spans.to_pydict() == {"owner": [3, 7, 9], "spans": [[0, 100, 120, 220], [0, 210], [0, 100]]}
