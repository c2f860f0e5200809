"""Mixtures of sources that meet their target word counts exactly.

Each document gets a random key from its identifier.  Within a source the
keys order the documents; ranges of equal width, which random keys fill
evenly, carry running word totals from one to the next.  A source's budget is
spent on whole epochs first and then in key order, so it is cut at one exact
place, and the same input always gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.llm.staging import staged
from draftlens.sources.tables import read_table

MAX_EPOCHS = 3
KEY_RANGES = 1024
WEIGHTS = (5, 2, 1)


def word_count(text):
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 5, 2, 1, repeating, over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: float(WEIGHTS[i % len(WEIGHTS)]) for i, source in enumerate(ordered)}


def target_sizes(sizes: dict[str | None, int], weights: dict[str | None, float],
                 max_epochs: int = MAX_EPOCHS) -> dict[str | None, float]:
    """Share the total of ``sizes`` by weight; no source gets over ``max_epochs`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    targets, open_sources, rest = {}, {s for s in sizes if weights.get(s, 0) > 0}, float(sum(sizes.values()))
    while open_sources:
        share = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > max_epochs * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_epochs * sizes[s]) if full else share * weights[s]
        rest -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return {s: targets.get(s, 0.0) for s in sizes}


def mix_plan(docs: DataFrame, weigh: Callable[[list], dict] = cycled_weights, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", max_epochs: int = MAX_EPOCHS,
             seed: int = 29) -> DataFrame:
    """How many words the mixture takes from every document.

    ``weigh`` maps the list of source names to their weights; that list, one
    entry per source of the mixing recipe, is all that reaches the driver.
    Returns ``id_col``, ``source_col``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  Per source ``taken`` adds up to the target
    rounded to a whole word; one document of a source may be taken in part.
    Null texts and white space have size 0; a null source is a source.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    sized = staged(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        key.alias("key"), F.shiftrightunsigned(key, 64 - (KEY_RANGES - 1).bit_length()).alias("range")), "mix-sizes")
    ranges = staged(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    sizes = {r["source"]: r["size"] for r in ranges.groupBy("source").agg(F.sum("range_size").alias("size")).collect()}
    targets = target_sizes(sizes, weigh(list(sizes)), max_epochs)
    spark = docs.sparkSession
    recipe = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "of_source string, source_size long, target double")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("source").alias("of_source"), F.col("range").alias("of_range"), "source_size", "target",
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    in_range = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = sized.withColumn("before", F.sum("size").over(in_range) - F.col("size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    return summed.join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (epochs * F.col("size") + F.least(F.greatest(left, F.lit(0)), F.col("size"))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mixture holds them: each row once per epoch that takes it.

    Documents stay whole: the one where a source's budget ends is in the last
    epoch when at least half of it fits.  Documents without words, or without
    an identifier, are not part of a mixture.
    """
    plan = mix_plan(docs, id_col=id_col, **options).where(F.col("size") > 0)
    copies = plan.groupBy(F.col(id_col).alias("__id")).agg(
        F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("__copies")).where("__copies > 0")
    return docs.join(copies, docs[id_col] == copies["__id"]).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mixture of all documents' sources, weighted 5, 2, 1 in turn, takes from each."""
    return mix_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
