"""Main texts of pages, vector codes and target resampling, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from draftlens.llm import main_text, resampling, vector_codes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _features(text: str | None) -> tuple[int, list[str]]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % 10_000


def test_resampling_matches_a_plain_calculation(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Alpha", "béta", "g4mma,", "delta-x", "été"], k=rng.randint(15, 60))) for _ in range(90)]
    texts += [None, "", "one", "x" * 700 + " y", texts[0], texts[0], "w " * 40_000, "!!! ---"]
    target = ["alpha béta alpha", None, "g4mma delta"]
    rows = [(i, t, i, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int, bucket int").repartition(4)
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resampled(
        docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    found = {i: _features(t) for i, t in enumerate(texts)}
    corpus = Counter(_bucket(f) for _, own in found.values() for f in own)
    wanted = Counter(_bucket(f) for t in target for f in _features(t)[1])
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, (_, own) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
                     for b in map(_bucket, own))
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
    long_enough = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(long_enough[: 5 * len(long_enough) // 100])}
    assert ranks and got == {i: (*e, ranks.get(i)) for i, e in expected.items()}


def test_resampling_without_documents_identifiers_or_target(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resampled(empty, empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b " * 20)] * 40, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resampling.resampled(nameless, empty).collect()) == [0] * 38 + [1, 2]


def _plain_codes(rows: list[tuple]) -> dict:
    """Every vector's code and errors, with all distances compared."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    parts = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    books = parts[:256].swapaxes(0, 1).copy()

    def nearest():
        apart = ((parts.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=0)

    for _ in range(4):
        chosen = nearest()[0]
        for p in range(4):
            for entry in set(chosen[p].tolist()):
                own = parts[chosen[p] == entry, p]
                books[p, entry] = own.sum(axis=0) // len(own)
    chosen, errors = nearest()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = defaultdict(int)
    for r, error in zip(rows, errors, strict=True):
        by_label[r[2]] += int(error)
    return {r[0]: (bytes(chosen[:, i].astype(np.uint8)).hex(), int(errors[i]), by_label[r[2]], digest)
            for i, r in enumerate(rows)}


@pytest.mark.parametrize("count", [700, 40, 1])
def test_vector_codes_match_all_distances(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (9, 12))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.002 if i % 2 else 0.2, 12)).tolist(), None if i % 5 == 0 else i % 4)
            for i in range(count)]
    # Repeated vectors tie; the others cannot be coded.
    rows += [(count + i, rows[0][1], 1) for i in range(5)]
    rows += [(count + 10, None, 1), (count + 11, [None] * 12, 1), (count + 12, [math.nan] * 12, 1),
             (count + 13, [math.inf] * 12, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.vector_codes(table.repartition(3)).collect()}
    assert got == _plain_codes(rows)


def test_vector_codes_of_an_empty_table(spark):
    assert vector_codes.vector_codes(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>
<div class="cookie-banner">We use cookies. <button>Fine</button></div>
<article><h1>{title} &amp; more</h1><p>First   paragraph<br>of {title}.<p>Second, not <b>closed.
<div class="ad">Buy {title} now</div><p>Third &lt;one&gt;</p>
<section class="comments"><h3>Comments</h3><p>I read all of {title} twice.</p></section></article>
<aside><p>Related texts</p></aside><form><label>Mail</label><input></form><footer>&copy; Site</footer>"""


def test_main_text_is_the_article_alone(spark):
    titles = ["Rivers", "Étoiles", "Bridges of stone", "Wind"] * 8
    long_page = "<body><nav><a>Top</a></nav><article>" + "<p>Same words again.</p>" * 6000 + "</article></body>"
    rows = [(i, PAGE.format(title=t), "own") for i, t in enumerate(titles)]
    rows += [(100, None, None), (101, "", None), (102, "<script>x</script>", None), (103, long_page, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, blocks string").repartition(3)
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(pages).collect()}
    for i, title in enumerate(titles):
        assert got[i] == f"{title} & more\nFirst paragraph of {title}.\nSecond, not closed.\nThird <one>"
    assert [got[i] for i in (100, 101, 102)] == ["", "", ""]
    assert got[103] == "\n".join(["Same words again."] * 6000)
    assert main_text.with_main_text(pages.limit(0)).count() == 0


def test_labels_of_layouts_it_has_not_seen():
    words = [f"word{i} and some more text" for i in range(50)]
    model, rng, seen = main_text.fit_labeller(words), random.Random(77), main_text.WordRows()
    pages = [main_text.built_layout(rng, words) for _ in range(300)]
    found = model.is_article([blocks for blocks, _ in pages], seen)
    right = np.concatenate([np.array(kept) == own for (_, kept), own in zip(pages, found, strict=True)])
    assert right.mean() > 0.98


def test_slopes_of_the_recurrent_network():
    model = main_text.BlockLabeller.untrained()
    model.weights = [w.astype(np.float64) for w in model.weights]
    rng = np.random.default_rng(2)
    features, lengths = rng.normal(size=(5, 3, model.weights[1].shape[0])), np.array([5, 2, 4])
    error = rng.normal(size=(5, 3)) * (np.arange(5)[:, None] < lengths)
    slopes = model.slopes(features, model.scores(features, lengths)[1], error)[1]
    for number, at in [(1, (3, 7)), (2, (1, 80)), (3, (50,)), (4, (2, 30)), (5, (4, 5)), (7, (30, 0))]:
        changed = []
        for step in (1e-5, -1e-5):
            model.weights[number][at] += step
            changed.append((model.scores(features, lengths)[0] * error).sum())
            model.weights[number][at] -= step
        assert (changed[0] - changed[1]) / 2e-5 == pytest.approx(slopes[number - 1][at], rel=1e-4)
