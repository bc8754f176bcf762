"""Mixing sources to target weights by whole copies of documents.

Every source has a number of words to give. Its documents start with equal, fractional numbers of
copies. Pivotal rounding pairs two documents and moves words at random from one to the other until one
has a whole number; the source's total never changes and each document keeps its expected share. Tasks
round the documents of one node of a tree and pass on the one that is left. The plan counts the fraction
of a source's last one in words, so that the source meets its target; copies taken by it are whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.llm.words import mix, slices
from respira.session import new_output_dir
from respira.sources.tables import table_path

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
LEAF_ROWS = 50_000
FAN = 64

_PLACE = "doc_id long, source string, size long, source_size long, target double, node long"
_ROWS = f"{_PLACE}, copies double"


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in slices(batch):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(texts.counts.astype(np.int64))],
                    ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        rows, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives: by weight, but at most three times what it has.

    One row per source. A source is at its limit if its share by weight, after those with lower limits
    per weight have been served, exceeds the limit; the others share what is left by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                                  (F.row_number().over(order) - 1) % len(WEIGHTS) + 1))
               .withColumn("most", MOST_COPIES * F.col("source_size")))
    served = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(served), F.lit(0)))
             / F.sum("weight").over(left))
    levels = sources.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("level", F.max(free).over(everything)).select(
        "source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).cast("double").alias("target"))


def round_copies(sizes: np.ndarray, copies: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Pivotal rounding of fractional copies; all but one become whole, and the words stay the same."""
    out = copies.copy()
    left = -1
    whole = np.floor(copies)
    part = (copies - whole).tolist()
    size, chance = sizes.tolist(), chances.tolist()
    for i in range(len(out)):
        if part[i] <= 1e-9 or part[i] >= 1 - 1e-9 or not size[i]:
            part[i] = float(round(part[i])) if size[i] else 0.0
            continue
        if left < 0:
            left = i
            continue
        up = min(size[left] * (1 - part[left]), size[i] * part[i])
        down = min(size[left] * part[left], size[i] * (1 - part[i]))
        moved = up if chance[i] * (up + down) < down else -down
        part[left] += moved / size[left]
        part[i] -= moved / size[i]
        open_ = [k for k in (left, i) if 1e-9 < part[k] < 1 - 1e-9]
        for k in (left, i):
            if k not in open_:
                part[k] = float(round(part[k]))
        left = open_[0] if open_ else -1
    return whole + np.array(part)


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target``, ``copies`` (whole ones), ``part_words``
    (the share of one more copy; for at most one document of a source) and ``taken``, all words
    taken. Sources come in code-point order, null last. Every input row gives one row and is rounded on
    its own, repeated rows too; documents without words take no part. Results depend on the rows alone.
    """
    stored = new_output_dir(spark, "sizes")
    word_counts(docs).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    nodes = max(1, -(-sizes.count() // LEAF_ROWS))
    targets = source_targets(sizes).withColumnRenamed("source", "name")
    rate = F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))
    rows = (sizes.join(targets, sizes.source.eqNullSafe(targets.name))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.pmod(F.xxhash64("doc_id"), F.lit(nodes)).alias("node"),
                    F.when(F.col("size") > 0, rate).otherwise(0.0).alias("copies")))

    def node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        ids = table["doc_id"].fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)
        chances = (mix(ids + np.uint64(1)) >> np.uint64(11)) / float(1 << 53)
        new = round_copies(table["size"].to_numpy(), table["copies"].to_numpy(), chances)
        return table.set_column(table.column_names.index("copies"), "copies", pa.array(new))

    settled = []
    whole = F.col("copies") == F.floor("copies")
    while True:
        folder = new_output_dir(spark, "mix")
        rows.groupBy("source", "node").applyInArrow(node, _ROWS).write.parquet(folder)
        done = spark.read.parquet(folder)
        if nodes == 1:
            settled.append(done)
            break
        settled.append(done.where(whole))
        nodes = -(-nodes // FAN)
        rows = done.where(~whole).withColumn("node", F.col("node") % nodes)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select(
        "doc_id", "source", "size", "source_size", "target", F.floor("copies").alias("copies"),
        F.round((F.col("copies") - F.floor("copies")) * F.col("size")).cast("long").alias("part_words"),
        F.round(F.col("copies") * F.col("size")).cast("long").alias("taken"))


def take_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed documents, whole: each as often as ``mix_sources`` says.

    A part copy becomes a whole one with the probability of its share, drawn from ``doc_id``, so a source's
    words differ from the plan by less than one document.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("part copy")), F.lit(1 << 30)) / (1 << 30)
    whole = F.col("copies") + (chance * F.col("size") < F.col("part_words")).cast("int")
    plan = plan.dropDuplicates(["doc_id"]).select("doc_id", whole.cast("int").alias("n")).where("n > 0")
    # The documents' columns stay in one struct, where their names can't clash with the plan's.
    mixed = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.doc_id").eqNullSafe(plan["doc_id"]))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select("doc.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    plan = mix_sources(spark, spark.read.parquet(table_path(folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "part_words")
