"""Near duplicates by SimHash: fingerprints within a few bits of each other form a group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import checkpointed, map_arrow, read_table, unused_name
from tidemark.llm.components import connected_components

if TYPE_CHECKING:
    import numpy as np

#: Fingerprints compared with each other at once; larger buckets are compared part by part.
PART = 2048


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text: a bit is set if it is in over half of the shingles' XXH64 hashes.

    Words end at ASCII white space and A-Z count as a-z. A text of fewer words than a shingle is
    one shingle, and one without words has fingerprint 0.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) \
        if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(seed)), ">u8")
    ones = np.zeros(64, "i8")
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(df: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Replace the text column by ``fingerprint`` (the 64 bits as a signed long)."""
    def run(batch):
        import numpy as np

        found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(text_col)]
        return [np.array(found, "u8").view("i8").tolist()]

    return map_arrow(df, run, "fingerprint long", drop=[text_col])


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Places (i, j) of fingerprints of one group that differ in at most ``radius`` bits.

    ``ends`` gives for every fingerprint where its group ends. Bit planes are stored vertically:
    word w of plane b holds bit b of fingerprints 64 w to 64 w + 63. To compare all fingerprints
    with those ``lag`` places later, each plane is shifted and the differences are added to
    bitwise counters, 64 distances at a time. The counters start so high that they overflow at
    ``radius`` + 1. A word is abandoned once all its distances have.
    """
    import numpy as np

    n = len(prints)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64 + 64), "u1")
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view("u1").reshape(-1, 8), axis=1,
                                bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    room, wide = ends - np.arange(n), radius.bit_length()
    for lag in range(1, int(room.max(initial=0))):
        valid = np.zeros(words * 64, "u1")
        valid[:n] = room > lag
        alive = np.packbits(valid, bitorder="little").view("<u8")
        at = np.flatnonzero(alive)
        alive = alive[at]
        skip, shift = divmod(lag, 64)
        counters = [np.full(len(at), np.uint64(0xFFFFFFFFFFFFFFFF if start else 0))
                    for start in ((2 ** wide - 1 - radius) >> k & 1 for k in range(wide))]
        for b, plane in enumerate(planes):
            low = np.minimum(at + skip, words)
            later = plane[low] >> np.uint64(shift)
            if shift:
                later |= plane[np.minimum(low + 1, words)] << np.uint64(64 - shift)
            carry = plane[at] ^ later
            for k in range(wide):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry
            if b % 8 == 7:
                left = np.flatnonzero(alive)
                if not len(left):
                    break
                if len(left) < len(at):
                    at, alive, counters = at[left], alive[left], [c[left] for c in counters]
        else:
            lane = np.unpackbits(alive.view("u1").reshape(-1, 8), axis=1, bitorder="little")
            word, place = np.nonzero(lane)
            first = at[word] * 64 + place
            yield np.stack([first, first + lag])


def link_groups(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of one it is linked to, directly or through others."""
    import numpy as np

    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for first, second in close_pairs(prints, ends, radius):
        apart = root[first] != root[second]
        for a, b in zip(first[apart].tolist(), second[apart].tolist()):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    while (root != root[root]).any():
        root = root[root]
    return root


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Links ``a`` > ``b`` between distinct fingerprints that join all within ``radius`` bits.

    The 64 bits are cut into ``blocks`` parts. Two fingerprints within the radius agree in at
    least ``blocks`` - ``radius`` of them, so that each choice of that many parts gives a key
    under which they may meet. A key with many fingerprints is split into parts, and each pair
    of parts is compared on its own. A group of n fingerprints yields fewer than n links.
    """
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("table"),
                                        F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(signed)]))
    met = prints.select("fingerprint", keys.alias("_k")).select("fingerprint", "_k.*")
    sizes = met.groupBy("table", "key").agg(F.count("*").alias("_n")).filter("_n > 1")
    split = F.ceil(F.col("_n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), split).cast("int")
    dealt = met.join(sizes, ["table", "key"]).withColumns({"_split": split, "_own": own}) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_split") - 1))) \
        .groupBy("table", "key", F.least("_own", "_other").alias("_i"),
                 F.greatest("_own", "_other").alias("_j")) \
        .agg(F.collect_list("fingerprint").alias("prints")).filter(F.size("prints") > 1)

    def link(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            root = link_groups(prints.view("u8"), np.repeat(np.cumsum(sizes), sizes), radius)
            a, b = prints, prints[root]
            apart = a != b
            a, b = a[apart], b[apart]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))],
                                             names=["a", "b"])

    return dealt.select("prints").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``df``: ``id``, ``fingerprint`` and ``component_id``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, texts without words
    (fingerprint 0) like any others. ``component_id`` is the smallest id that can be reached; it
    is null only where all ids in reach are.
    """
    prints = checkpointed(add_fingerprints(
        df.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_text", shingle))
    return prints.join(print_groups(prints, radius), "fingerprint")


def print_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` for each distinct fingerprint."""
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("_least"))
    linked = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("_root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return rooted.join(least, "_root").select("fingerprint", "component_id")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 4, radius: int = 4) -> DataFrame:
    """``df`` with one row of each group of near duplicates: that of the smallest id.

    Where several rows have that id, the one with the smallest text hash stays, and of equal
    rows one.
    """
    key = F.xxhash64(id_col, text_col)
    prints = checkpointed(add_fingerprints(
        df.select(F.col(id_col).alias("id"), key.alias("_key"), F.col(text_col).alias("_text")),
        "_text", shingle))
    best = prints.join(print_groups(prints, radius), "fingerprint").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "_key")).alias("_best"))
    chosen = best.select("_best.id", "_best._key") \
        .join(prints.groupBy("_key").agg(F.count("*").alias("_same")), "_key")
    own = unused_name(df, "_key")
    keyed = df.withColumn(own, key)

    def among(rows: Column) -> DataFrame:
        return keyed.join(chosen.filter(rows).select(F.col("_key").alias(own)), own, "left_semi")

    return among(F.col("_same") == 1) \
        .unionByName(among(F.col("_same") > 1).dropDuplicates([own])).drop(own)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at 4 bits and 4-word shingles."""
    found = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
