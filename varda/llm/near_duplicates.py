"""Near-duplicate documents: HyperMinHash candidates, verified on their full shingle sets.

1. Documents with equal shingle sets are grouped; the smallest id stands for the set.
2. Sets whose signatures agree in a whole band share a bucket. In each bucket the member
   with the most company over all its buckets is the hub: in a family of edited copies this
   tends to be the original, which is like all of them. Every member is compared with it.
3. These links give first components. Buckets that still hold several components are
   searched in full, but only for links between components, in blocks of bounded size.

So each candidate pair is either compared or already connected, and no list of all pairs is
ever made. A comparison first estimates the similarity from the signatures. Only texts that
are promising by that estimate are fetched, and their common shingles are counted.

Signatures can miss a pair, though rarely. The exact search takes the rarest shingles of each
set as its buckets instead: sets that are alike share one of them for certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.llm.components import connected_components
from varda.llm.hyperminhash import (
    BAND_REGISTERS,
    BANDS,
    REGISTERS,
    ShingleReader,
    band_keys,
    estimate_jaccard,
    signatures,
)
from varda.llm.texts import mix, sums_by_row, text_slices
from varda.session import materialize
from varda.sources.tables import read_table

#: Sets are alike from this percentage of common shingles on.
SIMILAR_PERCENT = 80
#: Estimates this far below, four standard deviations, are not verified.
MARGIN = 4 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Members of a bucket that one task compares with each other, or with a hub, and their shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 4_000_000

_TASK = "task long, rep long, component long, side int, band int"


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity and signature of each text's shingle set (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = ShingleReader(words)
        for batch in batches:
            for rows, text, bounds in text_slices(batch["text"]):
                shingles, first = read(text, bounds)
                sums = (sums_by_row_wrapping(mix(shingles ^ np.uint64(salt)), first) for salt in (3, 5))
                registers = signatures(shingles, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(rows.start, rows.stop - rows.start),
                        pa.array(np.diff(first).astype(np.int64)),
                        *(pa.array(x.view(np.int64)) for x in sums),
                        pa.array([row.tobytes() for row in registers], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    )


def sums_by_row_wrapping(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of unsigned values modulo 2^64 for each row."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array(band_keys(_registers(batch["registers"])).ravel())
        bounds = pa.array(np.arange(0, len(keys) + 1, BANDS), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["rep"], batch["n_shingles"], pa.ListArray.from_arrays(bounds, keys)],
            names=["rep", "n_shingles", "buckets"],
        )


def _ragged(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of the given rows, and where each row's items begin among them."""
    counts = first[rows + 1] - first[rows]
    begins = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(begins[-1]) + np.repeat(first[rows] - begins[:-1], counts), begins


def _candidates(
    task: pa.Table, sizes: np.ndarray, registers: np.ndarray | None, least: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row of one task with those that seem at least so similar, and the task's components.

    Without registers, all rows are candidates for each other. Rows of side 0 meet those of side 1, or each other if there is none. Only rows of different
    components meet; the caller may merge components in between.
    """
    components, side = task["component"].to_numpy().copy(), task["side"].to_numpy()
    band, across = task["band"][0].as_py(), bool(side.any())
    for row in np.flatnonzero(side == 0):
        others = np.flatnonzero(side == 1) if across else np.arange(row + 1, len(side))
        others = others[components[others] != components[row]]
        if registers is not None:
            likeness = estimate_jaccard(registers[others], registers[row], sizes[others], sizes[row])
            others = others[likeness >= least]
        if band > 0:  # a pair is compared in the first band that it shares
            earlier = registers[others, : band * BAND_REGISTERS] == registers[row, : band * BAND_REGISTERS]
            others = others[~earlier.reshape(len(others), band, BAND_REGISTERS).all(axis=2).any(axis=1)]
        if len(others):
            yield row, others, components


def _promising(task: pa.Table, least: float) -> pa.Table:
    """The rows of one task that take part in a candidate pair."""
    seen = np.zeros(len(task), bool)
    for row, others, _ in _candidates(task, task["n_shingles"].to_numpy(), _registers(task["registers"]), least):
        seen[row] = seen[others] = True
    return task.filter(pa.array(seen)).drop_columns(["n_shingles", "registers"])


def _links(task: pa.Table, least: float, read: ShingleReader) -> pa.Table:
    """Similar pairs of one task's documents that lie in different components.

    Registers are made anew from the texts, which costs less than to shuffle them beside the texts.
    """
    parts, counts, registers = [], [], []
    for chunk in task["text"].chunks:
        for _, text, bounds in text_slices(chunk):
            shingles, first = read(text, bounds)
            parts.append(shingles)
            counts.append(np.diff(first))
            if least > 0:
                registers.append(signatures(shingles, first))
    shingles, first = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    sizes, reps, found = np.diff(first), task["rep"].to_numpy(), []
    registers = np.concatenate(registers) if registers else None
    for row, others, components in _candidates(task, sizes, registers, least):
        own = shingles[first[row] : first[row + 1]]
        at, begins = _ragged(first, others)
        common = sums_by_row(own[np.searchsorted(own, shingles[at]).clip(max=len(own) - 1)] == shingles[at], begins)
        for other in others[100 * common >= SIMILAR_PERCENT * (sizes[others] + len(own) - common)]:
            if components[other] != components[row]:
                found.append((reps[row], reps[other]))
                components[components == components[other]] = components[row]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _per_task(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each task; one task's rows are in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def results(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero(np.diff(table["task"].to_numpy())) + 1
            cuts = [0, *cuts.tolist(), len(table)]
            done = pa.concat_tables([work(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
            return done.combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            task = table["task"].to_numpy()
            done = int(np.searchsorted(task, task[-1]))  # the last task may go on in the next batch
            rest = table.slice(done)
            if done:
                yield from results(table.slice(0, done))
        if rest:
            yield from results(rest)

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _verify(tasks: DataFrame, sets: DataFrame, docs: DataFrame, words: int, least: float) -> DataFrame:
    """Links found in each task (``task``, ``rep``, ``component``, ``side``, ``band``).

    Texts are fetched last, and only for rows whose registers leave a candidate.
    """
    rows = tasks
    if least > 0:
        rows = tasks.join(sets.select("rep", "n_shingles", "registers").dropDuplicates(["rep"]), "rep")
        rows = rows.select("task", "rep", "component", "side", "band", "n_shingles", "registers")
        rows = materialize(_per_task(rows, lambda task: _promising(task, least), _TASK))
    texts = docs.join(rows.select(F.col("rep").alias("doc_id")).distinct(), "doc_id")
    texts = texts.select(F.col("doc_id").alias("rep"), "text").dropDuplicates(["rep"])

    read = ShingleReader(words)
    return _per_task(rows.join(texts, "rep"), lambda task: _links(task, least, read), "a long, b long")


def _blocks() -> Column:
    """Blocks that a group is dealt to, by its rows and by the size of their sets."""
    blocks = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    return F.ceil(blocks).cast("int").alias("blocks")


def _hub_tasks(live: DataFrame) -> DataFrame:
    """Tasks that compare the members of each bucket with its hub; a busy hub gets several."""
    company = live.groupBy("rep").agg(F.sum("members").alias("company"))
    rank = F.struct((-F.col("company")).alias("order"), F.col("rep"))
    hubs = live.join(company, "rep").groupBy("bucket").agg(F.min(rank).alias("hub")).select("bucket", "hub.rep")
    pairs = live.select("bucket", "rep", "n_shingles").join(hubs.withColumnRenamed("rep", "hub"), "bucket").where("rep != hub")
    pairs = pairs.select("hub", "rep", "n_shingles").distinct()
    blocks = pairs.groupBy("hub").agg(_blocks())
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    members = pairs.join(blocks, "hub").select("hub", block.alias("block"), "rep", F.lit(1).alias("side"))
    own = blocks.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = members.union(own.select("hub", "block", F.col("hub").alias("rep"), F.lit(0).alias("side")))
    return rows.select(
        F.xxhash64("hub", "block").alias("task"), "rep", F.col("rep").alias("component"), "side", F.lit(-1).alias("band")
    )


def _block_tasks(live: DataFrame, components: DataFrame) -> DataFrame:
    """Tasks that search the buckets that still hold several components, block by block."""
    placed = live.where("members > 2").join(components.toDF("rep", "component"), "rep", "left")
    placed = placed.withColumn("component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = placed.join(mixed.where("low < high").select("bucket"), "bucket")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = open_rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "rep",
        "component",
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        "band",
    )


def _signature_buckets(sets: DataFrame) -> DataFrame:
    """One bucket for each band of each set's signature."""
    buckets = sets.select("rep", "n_shingles", "registers").mapInArrow(
        _with_bands, "rep long, n_shingles long, buckets array<long>"
    )
    return buckets.select("rep", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))


def _rare_shingle_buckets(sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """One bucket for each of a set's rarest shingles, as many as similar sets can't all lack.

    A set of n shingles shares at least 80 of 100 with a similar one. So the rarest shingle
    that both have is among the rarest n - 0.8 n + 1 of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = ShingleReader(words)
        for batch in batches:
            for rows, text, bounds in text_slices(batch["text"]):
                shingles, first = read(text, bounds)
                shingles = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
                ids = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([ids, shingles], names=["rep", "shingles"])

    texts = docs.join(sets.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    whole = texts.select("doc_id", "text").mapInArrow(run, "rep long, shingles array<long>")
    whole = whole.select("rep", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("bucket"))
    spread = whole.groupBy("bucket").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("rep").orderBy("texts", "bucket"))
    needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100) + 1
    rarest = whole.join(spread, "bucket").withColumn("place", place).where(F.col("place") <= needed)
    return rarest.select("rep", "n_shingles", F.lit(-1).alias("band"), "bucket")


def near_duplicate_components(docs: DataFrame, words: int = 5, exact: bool = False) -> DataFrame:
    """Find documents that are alike, directly or through others.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked if their sets of distinct
    shingles of ``words`` words have a Jaccard similarity of at least 0.8. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.
    A text with fewer words than a shingle has one, of all its words; null and empty texts
    have none and are linked with nothing. Of several rows with one id, one text counts in
    comparisons.

    With ``exact``, no pair can be missed, but every shingle of the corpus is shuffled.
    """
    docs = docs.select("doc_id", "text")
    sets = materialize(shingle_sets(docs, words))
    same = ["set_a", "set_b", "n_shingles"]
    reps = sets.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("rep"), F.first("registers").alias("registers"))
    reps = materialize(reps)

    buckets = _rare_shingle_buckets(reps, docs, words) if exact else _signature_buckets(reps)
    least = 0 if exact else SIMILAR_PERCENT / 100 - MARGIN
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members"), _blocks()).where("members > 1")
    live = materialize(buckets.join(shared, "bucket"))

    links = materialize(_verify(_hub_tasks(live), reps, docs, words, least))
    components = connected_components(links)
    more = _verify(_block_tasks(live, components), reps, docs, words, least)
    components = connected_components(components.toDF("a", "b").union(more))

    classes = reps.join(components.toDF("rep", "component"), "rep", "left")
    classes = classes.select(*same, F.coalesce("component", "rep").alias("component_id"))
    return (
        sets.select("doc_id", *same)
        .join(classes, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_components(spark: SparkSession, base_dir: str, words: int = 2) -> DataFrame:
    """Near-duplicate component of every document by its two-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, true for the one
    document of each component that a deduplicated corpus keeps.
    """
    found = near_duplicate_components(read_table(spark, base_dir, "documents"), words)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
