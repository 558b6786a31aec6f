"""Token ids of a corpus in document order, packed into grammar-compressed blocks.

A block holds the ids of consecutive documents under a small grammar: pairs of neighbouring ids
that occur often are replaced by a new id, again and again, and each replacement is stored as a
rule. With the number of ids that every rule expands to, the ids of one document can be decoded
without those in front of it. Blocks are rows of binary columns in Parquet files, which any
store that Spark writes to can hold.

Columns of a file: ``part`` and ``block`` (place in the order), ``n_ids``, ``docs`` (doc ids, in
order), ``sizes`` (ids of each document), ``first_rule`` (id of the first rule), ``rules`` (two
unsigned 32-bit ids a rule), ``lengths`` (ids each rule expands to, unsigned 32 bit) and
``symbols`` (what is left, unsigned ``width`` bit). All numbers are little-endian.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cache
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.bpe import RUN, WORDS, Codec, Vocabulary, pack
from tidemark.llm.common import per_process, read_bytes, read_table, shared_folder
from tidemark.llm.token_counts import tokenizer_path

if TYPE_CHECKING:
    import numpy as np

BLOCK_IDS = 1 << 19
#: A pair is replaced when it occurs this often in a block; a rule takes as much room as 6 ids.
LEAST_PAIRS = 12
SLOT_BITS = 17
FILE = ("part int, block int, n_ids long, docs array<long>, sizes array<long>, first_rule long, "
        "rules binary, lengths binary, width int, symbols binary")


def slots_of(pairs: np.ndarray, turn: int) -> np.ndarray:
    """The hashed slot of each pair; every turn has a hash of its own."""
    import numpy as np

    factor = np.uint64(pow(0x9E3779B97F4A7C15, 2 * turn + 1, 1 << 64))
    return (pairs * factor >> np.uint64(64 - SLOT_BITS)).view("i8")


def number(pairs: np.ndarray) -> np.ndarray:
    """A small number for each pair, the same for equal pairs and for no others.

    Of pairs that share a hashed slot one is numbered, and the others are hashed in another way.
    """
    import numpy as np

    numbers, held = np.empty(len(pairs), "i8"), np.empty(1 << SLOT_BITS, "u8")
    left, turn = np.arange(len(pairs)), 0
    while len(left):
        slots = slots_of(pairs, turn)
        held[slots] = pairs
        same = held[slots] == pairs
        numbers[left[same]] = slots[same] + (turn << SLOT_BITS)
        left, pairs, turn = left[~same], pairs[~same], turn + 1
    return numbers


def compress(ids: np.ndarray, first_rule: int,
             least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of ids, the first named ``first_rule``) and the symbols that remain.

    Each round counts the neighbouring pairs and replaces those found ``least`` times, until no
    such pair is left. Where two of them overlap, the more frequent one is replaced; in a run of
    one id, every other pair counts. A pair can only become frequent through a new id, so later
    rounds look at the pairs that have one or were frequent before.
    """
    import numpy as np

    symbols, rules, made = ids.astype("u4"), [np.empty(0, "u8")], 0
    at = np.arange(len(symbols) - 1)
    while len(at):
        pairs = symbols[at].astype("u8") << np.uint64(32) | symbols[at + 1]
        slots = slots_of(pairs, 0)
        full = (np.bincount(slots, minlength=1 << SLOT_BITS) >= least)[slots]
        at, pairs = at[full], pairs[full]
        numbers, places = number(pairs), np.arange(len(at))
        run = np.zeros(len(at), bool)  # overlaps an equal pair in front of it
        run[1:] = (pairs[1:] == pairs[:-1]) & (at[1:] == at[:-1] + 1)
        apart = (places - np.maximum.accumulate(np.where(run, 0, places))) % 2 == 0
        counts = np.bincount(numbers[apart])
        often = (counts >= least)[numbers]
        if not often.any():
            break
        at, pairs, numbers, apart = at[often], pairs[often], numbers[often], apart[often]
        single, own = at[apart], counts[numbers[apart]] << 32 | numbers[apart]
        weight = np.zeros(len(symbols) + 1, "i8")  # of each pair, with a free place at either end
        weight[single + 1] = own
        best = (own > weight[single]) & (own > weight[single + 2])
        taken, named = single[best], numbers[apart][best]
        used = np.bincount(named, minlength=len(counts)) >= max(least // 2, 1)
        taken, named = taken[used[named]], named[used[named]]
        symbols[taken] = first_rule + made + (np.cumsum(used) - 1)[named]
        spelled = np.zeros(len(counts), "u8")
        spelled[numbers] = pairs
        rules.append(spelled[used])
        made += len(rules[-1])
        kept, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        kept[taken + 1] = False
        again[at] = again[taken] = again[np.maximum(taken - 1, 0)] = True
        symbols = symbols[kept]
        at = np.flatnonzero(again[kept][:-1])
    pairs = np.concatenate(rules)
    return np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype("u4"), symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; a rule only names ids and earlier rules."""
    import numpy as np

    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((1 if a < first_rule else lengths[a - first_rule])
                       + (1 if b < first_rule else lengths[b - first_rule]))
    return np.array(lengths, "u4")


def decode(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, first_rule: int,
           start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place ``start`` to ``end`` of a block; only symbols that cover them expand."""
    import numpy as np

    texts: list[bytes] = []  # what each rule expands to
    for pair in rules.tolist():
        texts.append(b"".join(texts[i - first_rule] if i >= first_rule else i.to_bytes(4, "little")
                              for i in pair))
    spelled = np.append(np.arange(first_rule, dtype="<u4"), np.frombuffer(b"".join(texts), "<u4"))
    sizes = np.append(np.ones(first_rule, "i8"), lengths)
    begins = np.cumsum(sizes) - sizes

    after = np.cumsum(sizes[symbols])
    end = int(after[-1]) if end is None and len(after) else end or 0
    if end <= start:
        return np.empty(0, "<u4")
    first, last = np.searchsorted(after, [start, end - 1], side="right")
    part, after = symbols[first:last + 1], after[first:last + 1]
    before = int(after[0] - sizes[part[0]])
    shift = np.repeat(begins[part] + sizes[part] - after, sizes[part])
    return spelled[shift + np.arange(before, after[-1])][start - before:end - before]


def write_token_files(df: DataFrame, path: str, vocabulary: bytes, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` after each, and write the blocks in order of the ids.

    Rows of equal id are ordered by text, null ids come first, and a null text is an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    columns = StructType.fromDDL(FILE)

    def blocks(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(columns)
        encode, last_id = per_process(("library", shared.value), lambda: library_encoder(shared.value))
        first_rule = max(last_id, end_id) + 1
        closing = np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        docs, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            rules, symbols = compress(np.frombuffer(b"".join(held), "<u4"), first_rule)
            width = 16 if first_rule + len(rules) <= 1 << 16 else 32
            row = {"part": part, "block": number, "n_ids": size, "docs": docs,
                   "sizes": [len(x) // 4 for x in held], "first_rule": first_rule,
                   "rules": rules.astype("<u4").tobytes(),
                   "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
                   "width": width, "symbols": symbols.astype(f"<u{width // 8}").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py())
                docs.append(doc)
                held.append(ids + closing)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield packed()
                    docs, held, size, number = [], [], 0, number + 1
        if docs:
            yield packed()

    text = F.coalesce(F.col(text_col), F.lit(""))
    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    df.select(F.col(id_col).alias("_id"), text.alias("_text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(blocks, FILE).write.parquet(path)


def library_encoder(vocabulary: bytes) -> tuple[Callable[[str], bytes], int]:
    """A function from a text to its packed ids, by the tiktoken library, and the largest id."""
    import tiktoken

    known = Vocabulary(vocabulary)

    @cache
    def library(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=known.ids,
                                 special_tokens=known.special)

    def encode(text: str) -> bytes:
        try:
            return pack(library(WORDS).encode(text, allowed_special="all"))
        except ValueError:  # a run of white space is too long for the library's word pattern
            return b"".join(pack(library("(?s).+" if RUN.fullmatch(part) else WORDS)
                                 .encode(part, allowed_special="all")) for part in Codec(known).cut(text))

    return encode, max(known.texts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (packed as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(FILE).parquet(path)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n")) \
        .select("part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0))
                           .alias("_inside")) \
        .join(F.broadcast(parts), "part") \
        .select("part", "block", (F.col("_before") + F.col("_inside")).alias("start"))

    def documents(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = decode(rules, np.frombuffer(row["lengths"], "<u4"),
                             np.frombuffer(row["symbols"], f"<u{row['width'] // 8}"),
                             row["first_rule"])
                ends = np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["docs"], pa.int64()), pa.array(begins + row["start"], pa.int64()),
                    pa.array(row["sizes"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]) \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                         vocabulary_file: str = "byte_bpe_50k.json", end_id: int = 2,
                         path: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and check-sum each document.

    Without ``path`` the files go to a new folder beside the cluster's checkpoints.
    """
    path = path or f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    vocabulary = read_bytes(spark, tokenizer_path(vocabulary_file, tokenizer_dir))
    write_token_files(read_table(spark, base_dir, "documents"), path, vocabulary, end_id)
    return read_token_files(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
