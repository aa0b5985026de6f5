"""Token counts by byte-pair merging, without producing token ids.

A text's symbols form a linked list and its mergeable neighbours a heap.  The
neighbours whose joined piece has the best rank merge first (the leftmost of
equals), each merge takes one symbol away, and the count is what remains.
Characters without a piece of their own count as their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adlens.llm.arrow_text import pieces

_SPACE = "▁"
#: Counts of words and word parts that a worker keeps; then it starts afresh.
CACHE_WORDS = 1_000_000


class PieceCounter:
    """Counts tokens of whole texts under one piece vocabulary.

    ``ranks`` maps a piece to its merge rank, lower first.  Pieces hold the
    mark for a space only at their start (checked here), so no merge spans two
    words.  Nor does one span two characters that stand side by side in no
    piece: words are cut there, and each distinct part is merged once.
    """

    def __init__(self, ranks: dict[str, float]):
        if any(_SPACE in piece.lstrip(_SPACE) for piece in ranks):
            raise ValueError("a piece spans two words; words can't be counted apart")
        self.ranks = ranks
        self.joined = {piece[i:i + 2] for piece in ranks for i in range(len(piece) - 1)}
        self.known: dict[str, int] = {}

    def merge_count(self, word: str) -> int:
        """Initial symbols minus merges for one run of symbols."""
        ranks = self.ranks
        n = len(word)
        symbols = list(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            left = symbols[i]
            j = after[i]
            if not left or j >= n or len(left) + len(symbols[j]) != len(pair) or left + symbols[j] != pair:
                continue  # one side has merged elsewhere since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (joined := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[joined], i, joined))
            h = before[i]
            if h >= 0 and (joined := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[joined], h, joined))
        initial = n
        for char in word:
            if char not in ranks:
                initial += len(char.encode("utf-8", "surrogatepass")) - 1
        return initial - merges

    def word_count(self, word: str) -> int:
        known = self.known
        if word in known:
            return known[word]
        if len(known) >= CACHE_WORDS:
            known.clear()
        total = start = 0
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        for end in (*cuts, len(word)):
            part = word[start:end]
            count = known.get(part)
            if count is None:
                count = self.merge_count(part)
                if len(part) < 64:
                    known[part] = count
            total += count
            start = end
        if len(word) < 64:
            known[word] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; an empty text has none.

        A space mark stands before the text and for each space, and a run of
        marks belongs to the word that follows it.
        """
        if not text:
            return 0
        words = text.replace(_SPACE, " ").split(" ")
        get, slow = self.known.get, self.word_count
        if "" not in words:
            total = 0
            for word in words:
                word = _SPACE + word
                total += get(word) or slow(word)
            return total
        total = marks = 0
        for word in words[:-1]:
            marks += 1
            if word:
                total += slow(_SPACE * marks + word)
                marks = 0
        return total + slow(_SPACE * (marks + 1) + words[-1])


def read_pieces(model: bytes) -> dict[str, float]:
    """Piece to rank from a SentencePiece model file's bytes."""
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_proto=model)
    return {p.id_to_piece(i): -p.get_score(i) for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``
    in place of its text.

    ``model_path`` is a SentencePiece BPE model on the driver; Spark ships the
    file to the executors.  A null text counts as empty: no bytes, no tokens.
    Existing columns of the three names are replaced.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    added = ("n_bytes", "n_tokens")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*added, "over_limit")])
    rest = [f for f in kept.schema.fields if f.name != text]
    schema = StructType([*rest, *[StructField(c, LongType()) for c in added]])
    key = f"{model_path}:{len(model.value)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(read_pieces(model.value))
        counter = _counters[key]
        for batch in pieces(batches, text):
            texts = pc.fill_null(batch.column(text), "")
            counts = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
            columns = [batch.column(f.name) for f in rest]
            yield pa.RecordBatch.from_arrays([*columns, pc.binary_length(texts).cast(pa.int64()), counts],
                                             names=schema.names)

    return kept.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
