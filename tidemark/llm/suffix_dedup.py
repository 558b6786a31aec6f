"""Removal of passages that already stand earlier in the corpus, by matching hashed windows.

A suffix for every byte would multiply the corpus. Only places called anchors are sorted: in each
window of ``length`` bytes, the place whose next 48 bytes have the smallest hash. Equal windows
have their anchor at the same place, and the windows that share an anchor form a block.

1. The blocks are range-partitioned between sampled splitters and sorted, by the three leading
   bytes of their anchor and then by hashes of its bytes and of the block. A block that equals
   its neighbour in this order stood earlier as a whole.
2. Blocks that share only the anchor's bytes with a neighbour, or lie at the border of a
   partition, may still be equal in part. Their windows are compared one by one.

Windows are compared by three of their bytes and hashes of 88 bits. Ordering, spilling and the
choice of splitters are Spark's. No task needs all blocks with the same beginning.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_table, shared_folder

if TYPE_CHECKING:
    import numpy as np

GRAM = 48
#: Bytes hashed at once, for which a worker needs about 150 times as much memory.
PIECE = 1 << 19
#: ``at`` is the first window's place times the window's length, plus the number of windows.
#: What neighbouring rows share comes first, so that shuffle files compress well.
BLOCK = "id long, tie int, block long, key long, at long"
#: A null id counts as the least long, which comes before all others too.
NO_ID = -(1 << 63)
#: A block's hash ends in two zero bytes, which shuffle files hardly need room for.
HASH = 0xFFFFFFFFFFFF0000
_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(x: np.ndarray) -> np.ndarray:
    import numpy as np

    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)


def _doubled(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Polynomial hashes of all substrings whose length is a power of two, up to ``length``."""
    import numpy as np

    with np.errstate(over="ignore"):
        size, found = 1, {1: _mixed(data.astype("u8") + np.uint64(1))}
        while size * 2 <= length:
            h, power = found[size], np.uint64(pow(_BASE, size, 1 << 64))
            found[size * 2] = h[:-size] * power + h[size:]
            size *= 2
    return found


def _hashed(doubled: dict[int, np.ndarray], length: int, n: int) -> np.ndarray:
    """Hashes of the first ``n`` substrings of ``length`` bytes."""
    import numpy as np

    total, at = np.zeros(n, "u8"), 0
    for size in sorted(doubled, reverse=True):
        if length - at >= size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + doubled[size][at:at + n]
            at += size
    return total


def windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes: its hash, its anchor's place and the anchor's key.

    A key has the first three bytes in front and a hash of all 48 behind.
    """
    import numpy as np

    n = len(data) - length + 1
    grams = len(data) - GRAM + 1
    doubled = _doubled(data, length)
    whole = _mixed(_hashed(doubled, length, n))
    gram = _mixed(_hashed(doubled, GRAM, grams))
    least = gram >> np.uint64(32) << np.uint64(32) | np.arange(grams, dtype="u8")
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype("i8")
    lead = reduce(lambda a, b: a << np.uint64(8) | b, (data[i:i + grams].astype("u8") for i in range(3)))
    return whole, anchor, (lead << np.uint64(40) | gram >> np.uint64(24))[anchor]


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of bounded size: bytes, and for each window its text and place in it.

    A longer text is cut into pieces that overlap, so that each window is in one of them.
    """
    import numpy as np

    held, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[start:start + PIECE + length - 1]
            held.append((i, start, part))
            size += len(part)
            if size >= PIECE:
                yield _joined(held, np)
                held, size = [], 0
    if held:
        yield _joined(held, np)


def _joined(held: list, np) -> tuple:
    sizes = [len(part) for _, _, part in held]
    begins = np.cumsum([0, *sizes[:-1]])
    return (np.frombuffer(b"".join(part for _, _, part in held), "u1"),
            np.repeat([i for i, _, _ in held], sizes),
            np.arange(sum(sizes)) - np.repeat(begins - [s for _, s, _ in held], sizes),
            np.repeat(begins + sizes, sizes))


def anchored_blocks(docs: DataFrame, length: int) -> DataFrame:
    """One row per block: ``key`` of its anchor, ``block`` (a hash of all its bytes), document and
    the place ``at`` of its windows."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids, ties = batch.column(0), batch.column(1)
            texts = (t.as_py() for t in batch.column(2))
            for data, text, place, end in _pieces([t.encode() for t in texts], length):
                whole, anchor, key = windows(data, length)
                n = len(whole)
                inside = np.arange(n) + length <= end[:n]
                new = np.ones(n + 1, bool)
                new[1:n] = (anchor[1:] != anchor[:-1]) | (text[1:n] != text[:n - 1]) \
                    | (inside[1:] != inside[:-1])
                first = np.flatnonzero(new)
                first, last = first[:-1], first[1:] - 1
                first, last = first[inside[first]], last[inside[first]]
                block = _mixed(whole[first] * np.uint64(3) + whole[last] + (last - first).astype("u8"))
                of = pa.array(text[first])
                yield pa.RecordBatch.from_arrays([
                    ids.take(of), ties.take(of), pa.array((block & np.uint64(HASH)).view("i8")),
                    pa.array(key[first].view("i8")), pa.array(place[first] * length + last - first + 1),
                ], names=["id", "tie", "block", "key", "at"])

    return docs.mapInArrow(run, BLOCK)


def compare_neighbours(blocks: DataFrame) -> DataFrame:
    """Sort the blocks and give those that equal an earlier one (``repeated`` is true) or may do
    so in part (false).

    Each Arrow batch of the sorted rows is a bucket of its own. Where a run of equal keys reaches
    the border of a bucket, the first of its equal blocks goes on to the next step, and so does
    the first one behind the border, which are then compared.
    """
    order = ["key", "block", "id", "tie", "at"]

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            key, block = (batch.column(i).to_numpy() for i in (3, 2))
            place = np.stack([batch.column(i).to_numpy() for i in (0, 1, 4)])
            new_key = np.append(True, key[1:] != key[:-1])
            first = new_key | np.append(True, block[1:] != block[:-1])
            group = np.cumsum(new_key) - 1
            several = np.bincount(group[first]) > 1
            several[[0, -1]] = True
            leader = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
            repeated = (place != place[:, leader]).any(0)  # a copy of the row itself is not earlier
            chosen = pa.array(repeated | first & several[group])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(repeated)],
                names=[*batch.schema.names, "repeated"]).filter(chosen)

    return blocks.repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(run, BLOCK + ", repeated boolean")


def compare_windows(docs: DataFrame, open_blocks: DataFrame, length: int) -> DataFrame:
    """``id``, ``tie`` and ``at`` of the windows in ``open_blocks`` that stand earlier."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            parts, of, begins = [], [], []
            for i, (text, places) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                text = text.as_py().encode()
                for at in places.as_py():
                    start, n = divmod(at, length)
                    parts.append(text[start:start + n + length - 1])
                    of.append(i)
                    begins.append(start)
            for low in range(0, len(parts), 1 << 13):
                some = parts[low:low + (1 << 13)]
                sizes = np.array([len(x) for x in some])
                data = np.frombuffer(b"".join(some), "u1")
                whole, _, key = windows(data, length)
                ends = np.repeat(np.cumsum(sizes), sizes)[:len(whole)]
                inside = np.flatnonzero(np.arange(len(whole)) + length <= ends)
                place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) \
                    + np.repeat(begins[low:low + (1 << 13)], sizes)
                rows = pa.array(np.repeat(of[low:low + (1 << 13)], sizes)[inside])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array((key[inside] & np.uint64(HASH)).view("i8")), pa.array(whole[inside].view("i8")),
                    pa.array(place[inside] * length + 1),
                ], names=["id", "tie", "block", "key", "at"])

    # A window is a block by itself: only at the borders of buckets are any left to compare.
    with_text = docs.join(_by_document(open_blocks), ["id", "tie"])
    compared = stored(compare_neighbours(with_text.mapInArrow(run, BLOCK)))
    border = compared.filter("not repeated").drop("repeated")
    place = F.struct("id", "tie", "at")
    first = border.groupBy("key", "block").agg(F.min(place).alias("first"))
    return compared.filter("repeated").drop("repeated").unionByName(
        border.join(first, ["key", "block"]).filter(place != F.col("first")).drop("first"))


def _by_document(blocks: DataFrame) -> DataFrame:
    """All places of a document, whose number its length bounds, in one row."""
    return blocks.groupBy("id", "tie").agg(F.collect_set("at").alias("places"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written beside the cluster's checkpoints, in columns that take less room than those."""
    path = f"{shared_folder(df.sparkSession)}/compared-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_places(docs: DataFrame, length: int = 100) -> DataFrame:
    """For documents (``id``, ``tie``, ``text``) the ``places`` of windows that stand earlier."""
    compared = stored(compare_neighbours(anchored_blocks(docs, length)).drop("key", "block"))
    again = compare_windows(docs, compared.filter("not repeated").drop("repeated"), length)
    return _by_document(compared.filter("repeated").drop("repeated")
                        .unionByName(again.drop("key", "block")))


def cut(text: bytes, places: list[int] | None, length: int,
        whole_characters: bool) -> tuple[bytes, list]:
    """``text`` without the bytes of the windows at ``places``, and the removed spans."""
    spans: list[list[int]] = []
    for at in sorted(places or ()):
        start, n = divmod(at, length)
        end = start + n + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    if whole_characters:  # keep a character of which only a part is repeated
        for span in spans:
            while span[0] < span[1] and text[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[0] < span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), spans


def _keyed(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return df.select(key.alias("id"), F.hash(text).alias("tie"), text.alias("text"), *more)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 100) -> DataFrame:
    """``df`` with each passage of ``length`` bytes or more only where it stands first.

    Documents are ordered by their id (a long; nulls first), then by a hash of their text. Rows
    equal in both count as one document and keep the same text. Repeats are judged on the input.
    A null text stays null, other columns are passed on.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("_i"), F.col(text_col).alias("_t"))
    docs = _keyed(rows, "_i", "_t", "row")
    places = repeated_places(docs.drop("row"), length)

    def run(batch):
        return [[cut(t.as_py().encode(), r, length, True)[0].decode() for t, r in
                 zip(batch.column("text"), batch.column("places").to_pylist(), strict=True)]]

    kept = map_arrow(docs.join(places, ["id", "tie"], "left"), run, "kept string",
                     drop=["id", "tie", "text", "places"])
    text = F.when(F.col(f"row.`{text_col}`").isNotNull(), F.col("kept")).alias(text_col)
    return kept.select(*[text if c == text_col else F.col(f"row.`{c}`") for c in df.columns])


def document_repeats(spark: SparkSession, base_dir: str, length: int = 100) -> DataFrame:
    """Bytes and spans that stand earlier in the corpus, and a digest of what is left of each text."""
    docs = _keyed(read_table(spark, base_dir, "documents"), "doc_id", "text")

    def run(batch):
        from hashlib import sha256

        out = []
        for text, places in zip(batch.column("text"), batch.column("places").to_pylist(), strict=True):
            text = text.as_py().encode()
            kept, spans = cut(text, places, length, False)
            out.append((len(text), len(text) - len(kept), len(spans), sha256(kept).hexdigest()))
        return list(zip(*out)) if out else [[], [], [], []]

    cleaned = map_arrow(docs.join(repeated_places(docs, length), ["id", "tie"], "left"), run,
                        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
                        drop=["tie", "text", "places"])
    return cleaned.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), *cleaned.columns[1:])
