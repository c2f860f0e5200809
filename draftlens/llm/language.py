"""Language identification by dictionary compression.

Each language has a Zstandard dictionary of raw text.  A text is compressed
with every dictionary; the language whose dictionary makes it smallest is the
prediction.  Long texts are compressed in segments, so that the dictionaries
and not the text's own repetitions decide.  Where the best two sizes are close,
the text is compressed again at a higher level; what is still close then is
rejected.  Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.llm.quality import kept_out
from draftlens.sources.tables import read_table

DOCS_PER_LANGUAGE = 400
CHARS_PER_DOC = 500
SEGMENT_BYTES = 2048
LEVELS = (3, 12)
NARROW_MARGIN = 0.01
UNDETERMINED = "und"


def language_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                          docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, bytes]:
    """Raw dictionary content per language of ``docs``.

    The content is a piece of at most ``docs_per_language`` documents of each
    language, those with the smallest hashes: about 200 KB a language, whatever
    the corpus size.  A piece starts anywhere in its text, at a place chosen by
    the text's hash, so that shared openings do not fill the dictionary.  Null
    languages and texts teach nothing.
    """
    text = F.col(text_col)
    starts = F.greatest(F.length(text) - CHARS_PER_DOC + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(text), starts) + 1).cast("int")
    in_language = Window.partitionBy("lang").orderBy(F.xxhash64("id", "sample"), "sample")
    chosen = docs.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                         F.substring(text, start, CHARS_PER_DOC).alias("sample")).where(
        "lang IS NOT NULL AND sample IS NOT NULL").withColumn("at", F.row_number().over(in_language)).where(
        F.col("at") <= docs_per_language).groupBy("lang").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "sample")), asc=False),
                                 lambda s: s["sample"]), "\n").alias("content"))
    return {r["lang"]: r["content"].lower().encode("utf-8") for r in chosen.collect()}


def language_compressors(contents: list[bytes], level: int) -> list[zstandard.ZstdCompressor]:
    """One compressor for each dictionary's raw content."""
    compressors = []
    for content in contents:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=level)
        compressors.append(zstandard.ZstdCompressor(
            level=level, dict_data=own, write_content_size=False, write_checksum=False))
    return compressors


def compressed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the whole text takes under each compressor, segment by segment."""
    segments = [text[i : i + SEGMENT_BYTES] for i in range(0, len(text), SEGMENT_BYTES)]
    return np.array([sum(len(c.compress(s)) for s in segments) for c in compressors])


def identify(text: Column, dictionaries: dict[str, bytes], narrow_margin: float = NARROW_MARGIN) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each text.

    ``rejected`` marks texts whose best two sizes differ by less than
    ``narrow_margin`` of the smaller, or by a byte or less.  Null texts, texts
    without a letter, and all texts when nothing was learned are ``und``,
    rejected, with score 0.  Ties go to the language first by code point.
    """
    names = sorted(dictionaries)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def classify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_level = [language_compressors([dictionaries[n] for n in names], level) for level in LEVELS]
        for batch in texts:
            found = []
            for value in batch:
                text = value.as_py()
                if not names or text is None or not any(map(str.isalpha, text)):
                    found.append({"lang": UNDETERMINED, "score": 0.0, "rejected": True})
                    continue
                for compressors in by_level:
                    sizes = compressed_sizes(text.lower().encode("utf-8"), compressors)
                    best, *others = np.sort(sizes)
                    narrow = bool(others) and others[0] - best <= max(1, narrow_margin * best)
                    if not narrow:
                        break
                found.append({"lang": names[int(sizes.argmin())], "rejected": bool(narrow),
                              "score": float(1 / np.exp2(-(sizes - best).clip(0, 60).astype(float)).sum())})
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    return classify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents, by identifier hash, is held out of the dictionaries."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = kept_out(parts=4, part=2)
    found = identify(F.col("text"), language_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
