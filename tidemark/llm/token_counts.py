"""Token counts of whole texts under a byte-pair vocabulary, without producing the tokens."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, per_process, read_bytes, read_table

#: Counts of recent words that a worker keeps; the table starts anew when it is full.
KEPT_WORDS = 500_000


class MergeCounter(dict):
    """Tokens of a text segment, by counting merges; a dictionary of the segments seen so far.

    The symbols of a segment form a linked list and its adjacent pairs a heap. The pair of the
    lowest rank, the leftmost among equals, is popped and merged until none is left that the
    vocabulary knows. What remains is the number of first symbols less the number of merges.
    A character outside the vocabulary starts as its UTF-8 bytes, which never merge.
    """

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    @classmethod
    def from_model(cls, model: bytes) -> MergeCounter:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        plain = (i for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)))
        return cls({pieces.id_to_piece(i).replace("▁", " "): -pieces.get_score(i)
                    for i in plain})

    def __missing__(self, segment: str) -> int:
        self[segment] = count = self.merge(segment)
        return count

    def merge(self, segment: str) -> int:
        ranks, n = self.ranks, len(segment)
        count = sum(1 if c in ranks else len(c.encode()) for c in segment)
        following = list(range(1, n + 1))  # start of the next symbol; 0 for a merged one
        previous = list(range(-1, n))
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := segment[i:i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = following[left]
            if not right or right >= n or following[right] != end:
                continue  # one of the two has merged with another symbol since
            count -= 1
            following[left], following[right] = end, 0
            if end < n:
                previous[end] = left
                if (rank := ranks.get(segment[left:following[end]])) is not None:
                    heappush(heap, (rank, left, following[end]))
            if (before := previous[left]) >= 0:
                if (rank := ranks.get(segment[before:end])) is not None:
                    heappush(heap, (rank, before, end))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text, which gets one space in front as the vocabulary expects.

        No piece has a space after another character, nor a line feed, so that the text can be
        cut there and each distinct part is merged once.
        """
        if not text:
            return 0
        text = " " + text.replace("▁", " ")
        if "  " in text or "\0" in text:
            parts = re.findall(r" *[^ \n]+| +|\n", text)
        else:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return sum(map(self.__getitem__, parts))


def count_tokens(df: DataFrame, model: bytes, text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``model`` is the content of a sentencepiece BPE model that normalises nothing but spaces.
    The text column is left out of the result. A null text counts as empty, with no tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def count(batch):
        counter = per_process(("merge counter", shared.value),
                              lambda: MergeCounter.from_model(shared.value))
        counts = []
        for text in batch.column("_text"):
            counts.append(counter.count(text.as_py()))
            if len(counter) > KEPT_WORDS:
                counter.clear()
        return [counts]

    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = df.withColumns({"n_bytes": F.octet_length(text).cast("long"), "_text": text})
    return map_arrow(sized.drop(text_col), count, "n_tokens long", drop=["_text"]) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                          model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = read_bytes(spark, tokenizer_path(model_file, tokenizer_dir))
    return count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)


def tokenizer_path(file: str, folder: str | None = None) -> str:
    """``file`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    import os

    return f"{folder or os.environ['TOKENIZER_DIR']}/{file}"
