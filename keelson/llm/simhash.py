"""Near-duplicate groups by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.llm.batches import map_texts, numbered
from keelson.session import fresh_path
from keelson.sources.tables import load_table

CHUNK = 32768


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bitwise majority of the XXH64 hashes of word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def star_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within the given distance, at most one per fingerprint."""
    rest, links = np.unique(prints), []
    while len(rest):
        seed, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= bits
            if near.any():
                hits, rest = rest[near], rest[~near]
                queue.extend(hits)
                links.extend((int(h), int(seed)) for h in hits)
    return links


def near_links(prints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that share all but `bits` of their blocks.

    A key held by more than CHUNK fingerprints is split into chunks, and each
    pair of chunks is compared in a group of its own.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept) for kept in combinations(range(blocks), blocks - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"))
    many = keys.groupBy("mask", "key").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"), F.count("*").alias("n")).where("n > 1")
    rows = keys.join(many, ["mask", "key"]).withColumn("own", F.pmod(F.xxhash64("fp"), "chunks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    rows = rows.select("mask", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")

    def link(batches):
        held, group = [], None
        for batch in batches:
            table = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            cuts = np.flatnonzero((table[:4, 1:] != table[:4, :-1]).any(0)) + 1
            links = []
            for a, b in zip([0, *cuts], [*cuts, table.shape[1]]):
                if b > a:
                    now = tuple(table[:4, a])
                    if now != group and held:
                        links += star_links(np.concatenate(held), bits)
                        held = []
                    group = now
                    held.append(table[4, a:b])
            yield to_batch(links)
        yield to_batch(star_links(np.concatenate(held), bits) if held else [])

    def to_batch(links):
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return (rows.repartition("mask", "key", "i", "j").sortWithinPartitions("mask", "key", "i", "j")
            .mapInArrow(link, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node reachable.

    Alternates hooking every neighbour to the smallest one seen, above and
    below each node, until the links are stars. Each step is written to the shared folder.
    """
    spark = links.sparkSession

    def save(df):
        path = fresh_path(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def stars(edges, larger):
        both = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select("b", "m").union(least.select("a", "m")).where("b != m").toDF("a", "b").distinct()

    edges, before = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        edges = save(stars(stars(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def near_groups(docs: DataFrame, shingle: int = 3, bits: int = 3, blocks: int = 5) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id: the smallest doc_id reachable over close fingerprints.

    Texts without words share fingerprint zero. Null doc_ids get a component only from others.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "fingerprints")
    map_texts(docs, lambda t: (fingerprint(t, shingle),), "fp long").write.parquet(path)
    prints = spark.read.parquet(path)
    ids = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(ids.select("fp"), bits, blocks))
    ids = ids.join(roots, ids["fp"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fp"))
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    found = fresh_path(spark, "near-groups")
    ids.join(least, "root").select("fp", "component_id").write.parquet(found)
    return prints.join(spark.read.parquet(found), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; doc_ids may repeat or be null."""
    rows, key = numbered(docs)
    kept = near_groups(rows.select(F.col(key).alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").drop(key)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_groups(load_table(spark, folder, "documents"))
