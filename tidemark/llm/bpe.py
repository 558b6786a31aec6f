"""Byte-level BPE encoding and decoding of whole texts with a trie of the distinct words."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, per_process, read_bytes, read_table
from tidemark.llm.token_counts import tokenizer_path

#: The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A white-space run less its last character, where another word follows: one word of its own.
BLANK = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN = re.compile(f"([{BLANK}]{{2,}}(?=[{BLANK}][^{BLANK}])|[{BLANK}]{{2,}}\\Z)")
#: What a worker keeps for later texts: about 70, 20 and 20 MB.
KEPT_PARTS = 400_000
KEPT_PAIRS = 200_000
KEPT_STEPS = 200_000
#: Characters and rows that are encoded at once.
HELD = 2_000_000
ROWS = 1_000


def byte_signs() -> dict[str, int]:
    """The printable characters by which vocabulary files write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, file: bytes):
        content, signs = json.loads(file), byte_signs()
        spelled = content["model"]["vocab"]
        self.ids = {bytes(map(signs.__getitem__, t)): i for t, i in spelled.items()
                    if all(c in signs for c in t)}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        for text, i in self.special.items():
            self.ids.pop(text.encode(), None)
        self.texts = {i: t for t, i in self.ids.items()} \
            | {i: t.encode() for t, i in self.special.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        self.merges = {(spelled[a], spelled[b]): (rank, spelled[a + b])
                       for rank, (a, b) in enumerate(merges)}
        self.halves = {made: (rank, *pair) for pair, (rank, made) in self.merges.items()}
        self.longest = max(map(len, self.ids))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their bytes are encoded at once.

        Looks back in time from the finished tokens: of the two symbols at the border, the one
        made later is taken apart, until both are bytes. If at some time the two could merge
        before the merge that used up one of them, they would have. Among merges of one rank
        the leftmost comes first: one inside ``left`` precedes one across the border, which
        precedes one inside ``right``.
        """
        merges, halves = self.merges, self.halves
        used_left = used_right = len(merges) + 1
        while True:
            across = merges.get((left, right))
            if across is not None and across[0] < used_left and across[0] <= used_right:
                return False
            made_left, made_right = halves.get(left), halves.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                used_left, _, left = made_left
                used_right = len(merges) + 1 if used_right > used_left else used_right
            else:
                used_right, right, _ = made_right
                used_left = len(merges) + 1 if used_left > used_right else used_left


class PrefixTrie:
    """Encodings of words that share prefixes.

    Each node is a prefix and holds the last token of its encoding. The encoding of a prefix is
    that of a shorter one plus a last token, and there is exactly one token for which the two
    last tokens may stand side by side, that is, for which merging their bytes gives the same
    two tokens again. A node thus follows from the nodes above it, and is worked out once for
    all words below it. Words are given in sorted order, so that the trie is walked depth first;
    only the nodes on the path to the last word are kept.

    A node also holds its tail, the longest end of the prefix with which some token begins. All
    tokens that may come last are ends of the tail, and the next tail follows from it and the
    next byte. Tails are numbered; there are no more of them than beginnings of tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.begun = {t[:n] for t in vocabulary.ids for n in range(len(t) + 1)}
        self.numbers = {b"": 0}
        self.tails = [b""]
        self.ends: list[tuple[tuple[int, int], ...]] = [()]
        self.next_tails: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}
        self.word = b""
        self.path = [(-1, 0, 0)]

    def encode(self, word: bytes) -> list[int]:
        path, ends, next_tails, pairs = self.path, self.ends, self.next_tails, self.pairs
        depth = shared_bytes(self.word, word)
        self.word = b""  # in case a byte has no token
        del path[depth + 1:]
        tail = path[depth][2]
        for byte in word[depth:]:
            depth += 1
            step = tail << 8 | byte
            if (tail := next_tails.get(step)) is None:
                tail = self.next_tail(step)
            for token, size in ends[tail]:
                if size == depth:
                    break
                pair = path[depth - size][0] << 32 | token
                if (fits := pairs.get(pair)) is None:
                    fits = self.stay_apart(pair)
                if fits:
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {byte}")
            path.append((token, depth - size, tail))
        self.word = word
        ids = []
        while depth:
            token, depth, _ = path[depth]
            ids.append(token)
        ids.reverse()
        return ids

    def next_tail(self, step: int) -> int:
        """The number of the tail that follows a tail and a byte, ``step`` in one number."""
        ids, tail = self.vocabulary.ids, self.tails[step >> 8] + bytes([step & 255])
        while tail not in self.begun:
            tail = tail[1:]
        if (number := self.numbers.get(tail)) is None:
            self.numbers[tail] = number = len(self.tails)
            self.tails.append(tail)
            self.ends.append(tuple((ids[tail[i:]], len(tail) - i) for i in range(len(tail))
                                   if tail[i:] in ids))
        if len(self.next_tails) >= KEPT_STEPS:
            self.next_tails.clear()
        self.next_tails[step] = number
        return number

    def stay_apart(self, pair: int) -> bool:
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = fits = self.vocabulary.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return fits


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7 >> 3)


def pack(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Codec:
    """Texts to packed ids and back. ``encode_parts`` packs the parts that were not seen before."""

    def __init__(self, vocabulary: Vocabulary,
                 encode_parts: Callable[[list[str]], Iterable[bytes]] | None = None):
        import regex

        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        self.trie = PrefixTrie(vocabulary)
        self.encode_parts = encode_parts or self.through_trie
        self.known: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def through_trie(self, parts: list[str]) -> Iterable[bytes]:
        """The packed ids of each part; each distinct word in them is encoded once."""
        split = [[p] if RUN.fullmatch(p) else self.words.findall(p) for p in parts]
        words = sorted({w for ws in split for w in ws})
        packed = {w: pack(self.trie.encode(w.encode())) for w in words}
        return (b"".join(map(packed.__getitem__, ws)) for ws in split)

    def cut(self, text: str) -> list[str]:
        """Parts of ``text`` in order, each of which splits into words as it does in the text.

        The text is cut in front of every space and line feed. A longer run of white space is
        cut out first, as its word depends on what follows it.
        """
        parts: list[str] = []
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.vocabulary.special:
                parts.append(piece)
                continue
            # Only a text that splitting and joining would shorten has longer runs.
            runs = len(" ".join(piece.split())) < len(piece)
            for i, part in enumerate(RUN.split(piece) if runs else [piece]):
                if i % 2:
                    parts.append(part)
                elif "\0" in part:
                    parts += self.words.findall(part)
                elif part:
                    parts += part.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return parts

    def learn(self, parts: set[str]) -> None:
        """Encode the parts not seen yet. Of too many known ones, those in ``parts`` stay."""
        if len(self.known) > KEPT_PARTS:
            self.known = {p: self.known[p] for p in parts if p in self.known}
        self.known.update((t, pack([i])) for t, i in self.vocabulary.special.items())
        new = list(parts.difference(self.known))
        self.known.update(zip(new, self.encode_parts(new), strict=True))

    def encode(self, texts: Iterable[str]) -> Iterable[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, in order."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(self.cut(text))
            size += len(text)
            if size > HELD:
                yield from self.finish(held)
                held, size = [], 0
        yield from self.finish(held)

    def finish(self, held: list[list[str]]) -> list[bytes]:
        self.learn(set().union(*held))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in held]

    def decode(self, packed: bytes) -> str:
        import numpy as np

        texts = self.vocabulary.texts
        return b"".join(map(texts.__getitem__, np.frombuffer(packed, "<u4").tolist())) \
            .decode("utf-8", "replace")


def encode_texts(df: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """Replace each text by its token ``ids`` (array of int) and their number, ``n_tokens``.

    ``vocabulary`` is the content of a byte-level BPE file. No special tokens are added; their
    strings inside a text become the special token. A null text is encoded as an empty one.
    """
    def fill(codec: Codec, packed: list[bytes]) -> list:
        import numpy as np
        import pyarrow as pa

        sizes = np.array([len(p) // 4 for p in packed], "i8")
        offsets = pa.array(np.append(0, np.cumsum(sizes)).astype("i4"))
        ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        return [pa.ListArray.from_arrays(offsets, ids), pa.array(sizes)]

    return with_codec(df, vocabulary, text_col, fill, "ids array<int>, n_tokens long")


def decode_texts(df: DataFrame, vocabulary: bytes, ids_col: str = "ids") -> DataFrame:
    """Replace token ids by their ``text``; null ids give an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch):
        import numpy as np

        codec = per_process(("codec", shared.value), lambda: Codec(Vocabulary(shared.value)))
        return [[codec.decode(np.array(ids.as_py() or [], "<u4").tobytes())
                 for ids in batch.column(ids_col)]]

    return map_arrow(df, run, "text string", drop=[ids_col])


def digest_encodings(df: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the SHA-256 of the packed ids and of the text decoded from them.

    The same work as :func:`encode_texts` for comparing two corpora or two vocabularies without
    keeping their tokens.
    """
    def fill(codec: Codec, packed: list[bytes]) -> list:
        from hashlib import sha256

        return [[len(p) // 4 for p in packed], [sha256(p).hexdigest() for p in packed],
                [sha256(codec.decode(p).encode()).hexdigest() for p in packed]]

    return with_codec(df, vocabulary, text_col, fill,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_codec(df: DataFrame, vocabulary: bytes, text_col: str, fill: Callable,
               added: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch):
        codec = per_process(("codec", shared.value), lambda: Codec(Vocabulary(shared.value)))
        texts = (t.as_py() or "" for t in batch.column(text_col))
        return fill(codec, list(codec.encode(texts)))

    return map_arrow(df, run, added, drop=[text_col], rows=ROWS)


def document_encodings(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                       vocabulary_file: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode every document and decode it again; token counts and digests of both."""
    vocabulary = read_bytes(spark, tokenizer_path(vocabulary_file, tokenizer_dir))
    documents = read_table(spark, base_dir, "documents").select("doc_id", F.col("text"))
    return digest_encodings(documents, vocabulary)
