"""Corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from draftlens.llm import (
    chunked_bpe,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    vector_dedup,
    web_archive,
)
from draftlens.session import work_dir

SCHEMA = "doc_id long, text string, source string, shard int, kept string"


def _documents() -> list[tuple]:
    """Made-up texts with copies, near copies, a hot text, nulls, blanks and columns named like results."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0]] * 40 + [texts[1] + " end", "", " \n\t", None, None, "É  x  y", "w1\n" * 3]
    return [(i, t, None if i % 11 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(docs, empty):
    got = sharding.shard_by_bytes(docs, "doc_id", F.octet_length("text") + 16, 4).toPandas()
    loads = got.groupby("shard")["bytes"].sum()
    assert sorted(got.doc_id) == list(range(len(_documents()))) and len(loads) == 4
    assert loads.max() - loads.min() <= got["bytes"].max()
    for slots in got.groupby("shard").slot:
        assert sorted(slots[1]) == list(range(len(slots[1])))
    assert sharding.shard_by_bytes(empty, "doc_id", F.lit(1), 4).count() == 0


def test_one_key_for_all_rows_is_cut_between_shards(docs):
    got = sharding.shard_by_bytes(docs.withColumn("doc_id", F.lit(None).cast("long")), "doc_id", F.lit(10), 4)
    assert {r["count"] // 5 for r in got.groupBy("shard").count().collect()} <= {5}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts(docs, empty, keep):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in _documents():
        groups.setdefault(text or "", []).append(i)
    pick = min if keep == "smallest" else max
    for r in exact_dedup.equal_texts(docs, keep=keep).collect():
        same = next(g for g in groups.values() if r["doc_id"] in g)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (pick(same), len(same), r["doc_id"] == pick(same))
    left = exact_dedup.drop_equal_texts(docs, keep=keep)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_equal_texts(docs.unionByName(docs), keep=keep).count() == len(groups)
    assert exact_dedup.equal_texts(empty).count() == 0


def test_runs_are_merged_in_pairs(spark):
    # Digests of 6 made-up runs; the texts 3 and 4 share a 64-bit digest but not the longer one.
    sha = [b"a", b"b", b"c", b"d", b"e"]
    rows = [(run, t % 2, min(t, 3), sha[t], 1, (False, 10 * run + t, run), 1) for run in range(6) for t in range(run % 5, 5)]
    runs = exact_dedup.combined(spark.createDataFrame(
        rows, "run int, range int, digest long, sha256 binary, bytes int, "
              "stays struct<blank boolean, id long, row long>, rows long"), "smallest")
    for left in (3, 2, 1):
        runs = exact_dedup.merge_runs(runs, 2, "smallest")
        assert runs.select("run").distinct().count() == left
    assert sorted((r["sha256"][0] - 97, r["stays"]["id"], r["rows"]) for r in runs.collect()) == [
        (0, 0, 2), (1, 1, 3), (2, 2, 4), (3, 3, 5), (4, 4, 6)]


def test_near_copies_match_all_pairs(docs, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in _documents()}
    parent = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            parent[a] = min(parent[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (prints[i], parent[i]) for i in prints}
    assert simhash.near_copies(empty).count() == 0


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    values = list({base ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(150)})
    frame = spark.createDataFrame(list(zip(values, range(len(values)), strict=True)), "fingerprint long, first long")
    links = {tuple(r) for r in simhash.fingerprint_links(frame, 2, shard_limit=5).collect()}
    parent = list(range(len(values)))
    reached = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            parent[i] = min(parent[j] for j, y in enumerate(values) if (x ^ y).bit_count() <= 2)
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert parent == reached


def test_repeated_members_keep_their_links():
    chain = [(0b0000, 5), (0b0011, 9), (0b1111, 1)]
    assert dict(simhash.linked_in_shard(chain + chain[:1], 2)) == {5: 1, 9: 1}
    far = 0xFF00
    assert dict(simhash.linked_in_shard([*chain, (far, 5), (far + 1, 7)], 2)) == {5: 1, 7: 1, 9: 1}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(6, 24))
    vectors = [(c + rng.normal(size=24) * 0.2).tolist() for c in np.repeat(centre, 15, axis=0)]
    vectors += [vectors[0], [0.0] * 24, None, [float("nan")] * 24, [None] * 24]
    rows = [(i, v, None if i % 17 == 3 else i % 2) for i, v in enumerate(vectors)]
    got = vector_dedup.near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    want = dict.fromkeys(range(len(rows)), 0)
    for i, v, label in rows[:91]:
        for j, w, other in rows[:91]:
            if i != j and label is not None and label == other:
                want[i] += np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
    found = {r["vec_id"]: r["n_links"] for r in got.collect()}
    assert sum(found.values()) >= 0.98 * sum(want.values()) > 0
    assert all(found[i] <= want[i] for i in want)


def test_mixture_meets_its_targets(docs, empty):
    plan = mixing.mix_plan(docs).toPandas()
    for _, rows in plan.groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 1
        assert (rows.taken <= 3 * rows["size"]).all() and rows["size"].sum() == rows.source_size.iloc[0]
    assert mixing.target_sizes({"a": 10, "b": 100}, {"a": 5.0, "b": 1.0}) == {"a": 30.0, "b": 80.0}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_plan(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_tokens_equal_whole_ones(name):
    rng = random.Random(3)
    encoder = chunked_bpe.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), spaces_per_chunk=2)
    parts = [" ", "  ", "\n", " ", "a", "the of", "é", "'s", "12", "<|endoftext|>", "!!", "中文", "\x1c", " and"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together():
    class Counting:
        pieces = 0

        def encode_batch_fast(self, texts, **options):
            self.pieces += len(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder = chunked_bpe.ChunkEncoder(chunked_bpe.default_tokenizer())
    whole, encoder.tokenizer = encoder.tokenizer, Counting()
    rng = random.Random(5)
    # Made-up words, among them letters of two to four bytes and a special token.
    words = ["".join(rng.choices("abcdefgé中😀'1-\xa0", k=7)) for _ in range(3000)] + ["x<|endoftext|>y"]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(5)]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == whole.decode(ids.tolist(), skip_special_tokens=False) == text
    assert encoder.tokenizer.pieces < len(words) / 10


def test_tokens_decode_to_the_text(docs):
    file = chunked_bpe.default_tokenizer()
    got = chunked_bpe.tokenized(docs, file).withColumn("again", chunked_bpe.decode_tokens(F.col("token_ids"), file))
    assert all(r["decoded"] == r["again"] == (r["text"] or "") for r in got.collect())


def test_similar_lines(spark, empty):
    line = "the quick brown fox jumps over the lazy dog while seven wizards juggle boxes of liquid jugs tonight"
    rows = [(3, f"{line}\nshort"), (1, f"other words stand here alone\n\n{line}!"), (2, "short\nshort"), (None, line), (4, None)]
    got = {(r["doc_id"], r["line_no"]): (r["keep_id"], r["keep_line_no"]) for r in line_dedup.similar_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(3, 0): (1, 2), (3, 1): (2, 0), (1, 0): (1, 0), (1, 2): (1, 2), (2, 0): (2, 0), (2, 1): (2, 0)}
    assert line_dedup.similar_lines(empty).count() == 0


def test_similar_lines_of_documents_with_64_bit_identifiers(spark):
    long_line = "a line long enough to be signed by its shingles"
    rows = [(2**62 + 5, f"x\n{long_line}"), (-(2**63), f"{long_line}\nother"), (7, "\n" * 3 + "x")]
    got = {(r["doc_id"], r["line_no"]): (r["keep_id"], r["keep_line_no"]) for r in line_dedup.similar_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = (-(2**63), 0)
    assert got == {(2**62 + 5, 0): (7, 3), (2**62 + 5, 1): first, first: first, (-(2**63), 1): (-(2**63), 1),
                   (7, 3): (7, 3)}


def test_crowded_buckets_lose_no_similar_lines(spark, monkeypatch):
    # Made-up lines that drift away from one another, so buckets hold many lines of which only some are similar.
    rng = random.Random(11)
    base = "".join(rng.choices("abcdefghij klmnop", k=240)).strip()
    lines = [base]
    for _ in range(240):
        at, parent = rng.randrange(len(base) - 8), rng.choice(lines[-60:])
        lines.append(parent[:at] + "".join(rng.choices("qrstuv", k=rng.randint(1, 8))) + parent[at + 6 :])
    starts = np.cumsum([0] + [len(t) + 1 for t in lines[:-1]])
    bands = line_dedup.line_bands("\n".join(lines), starts, starts + np.array([len(t) for t in lines]))
    top = list(range(len(lines)))

    def root(i):
        return i if top[i] == i else root(top[i])

    for i in range(len(lines)):
        for j in range(i):
            if (bands[i] == bands[j]).any() and line_dedup.jaccard(*map(line_dedup.shingles, (lines[i], lines[j]))) >= 0.8:
                a, b = sorted((root(i), root(j)))
                top[b] = a
    want = {i: root(i) for i in range(len(lines))}
    assert max(sum(bands[:, 0] == b) for b in bands[:, 0]) > 2 * line_dedup.SMALL_BUCKET
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for block in (line_dedup.BLOCK_CHARS, 3000):
        monkeypatch.setattr(line_dedup, "BLOCK_CHARS", block)
        assert {r["doc_id"]: r["keep_id"] for r in line_dedup.similar_lines(docs).collect()} == want


def test_archives_return_every_page(spark):
    page = "<p>" + "text " * 50
    rows = [(5, "http://a", page), (2, None, page), (9, "http://b c", page), (1, "u", "x"), (3, "u", "x"),
            (4, "u", None), (None, "u", page), (-7, "u", "é" * 200)]
    folder = work_dir(spark, "test-archive")
    manifest = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in web_archive.read_archives(manifest, folder).collect()}
    assert len(got) == len(rows)
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {5: 2, 9: 2}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i]["payload_digest"] == hashlib.sha256(data).hexdigest() and got[i]["payload_bytes"] == len(data)


def test_held_out_accuracy(spark, sf_dir):
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.document_quality(spark, sf_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.9 and found.score.between(0, 1).all()
    named = language.document_languages(spark, sf_dir).where("held_out").join(documents, "doc_id").toPandas()
    assert (named.lang_pred == named.lang).mean() > 0.95


def test_dictionaries_learn_from_whole_texts(spark):
    # Made-up texts with one opening, longer than a sample, and bodies of their own.
    opening = "all rights reserved " * 30
    rows = [(i, opening + f"body{i} " * 400, "en") for i in range(20)] + [(20, "short text", "de")]
    learned = language.language_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sum(f"body{i} ".encode() in learned["en"] for i in range(20)) > 10
    assert learned["de"] == b"short text"


def test_models_without_anything_to_learn(docs, spark):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality.fit_quality(docs, nothing).score(F.col("text")).alias("s")).distinct().collect()
    assert [r["s"] for r in scores] == [0.5]
    assert docs.select(language.identify(F.col("text"), {})["lang"].alias("l")).distinct().collect()[0]["l"] == "und"
