"""Lays tokenised documents out in sequences of bounded length, in order.

The documents of one input partition are one stream of token ids, each document closed
by an end id. Dynamic programming chooses where to cut the stream into windows: at the
end of a document for free, at the end of a sentence for a small penalty, and inside a
sentence, for a larger one, only every ``stride`` ids. It minimises these penalties plus
the padding. The best earlier cut for each position is the smallest of a sliding window
of costs, which a monotone queue yields in constant time.

What remains at the end of a partition goes into sequences whose lengths are powers of
two; these need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
SENTENCE_ENDS = (".", "!", "?", "…", "。")
#: Marks that never combine with a letter or take part in a contraction.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Bytes of text encoded in one step, unless one text alone has more.
SLICE_BYTES = 8_000_000


class Letters(dict):
    """How a tokenizer writes each letter before merging; a table for ``str.translate``.

    Characters that the tokenizer does not join to a letter become spaces.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = self.tokenizer.normalizer.normalize_str("a" + chr(code))
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        self[code] = pieces[0][0][1:] if len(pieces) == 1 else " "
        return self[code]


class WordTokenizer:
    """Token ids of texts, each distinct white-space-separated word encoded once.

    Exact for tokenizers that split texts at white space and drop it, and that keep
    letters and marks apart. About ``max_words`` words and as many runs of letters are
    remembered at a time.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        # Spark already runs a task per core; the library's own threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        # A letter and a mark never share a token. Words without their closing marks
        # recur far more often, and letters alone need only the merges.
        core = word.rstrip(MARKS)
        symbols = core.translate(self.letters) if core.isalpha() and is_normalized("NFC", core) else " "
        if " " in symbols:
            return self._whole(word)
        ids = self.parts.get(symbols)
        if ids is None:
            ids = array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()
            self.parts[symbols] = ids
        mark = word[len(core):]
        if mark and mark not in self.parts:
            self.parts[mark] = self._whole(mark)
        return ids + self.parts[mark] if mark else ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self.words) > self.max_words:
            self.words = {}
        if len(self.parts) > self.max_words:
            self.parts = {}
        # Other kinds of white space stay inside a word, for the tokenizer to handle.
        spaced = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        for word in distinct:
            if word not in self.words:
                self.words[word] = self._word(word)
        ids = pa.array([self.words[word] for word in distinct], pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, dtype="<i8")[split.offsets.to_numpy()] // 4
        stream = np.frombuffer(data or b"", dtype="<u4")
        return [stream[low:high] for low, high in zip(bounds, bounds[1:])]


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Cuts that minimise padding plus penalties, the last position free of both.

    ``positions`` are the allowed cuts in rising order, at most ``size`` apart; a window
    lies between two chosen cuts and holds up to ``size`` ids. The stream starts at 0.
    """
    places, costs = [0, *positions.tolist()], [0.0, *penalties.tolist()]
    total, previous = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for i in range(1, len(places)):
        while places[queue[0][1]] < places[i] - size:
            queue.popleft()
        best, previous[i] = queue[0]
        total[i] = best + size - places[i] + costs[i]
        key = total[i] + places[i]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    # The last window may stay short: every window that reaches the end counts alike.
    last = len(places) - 1
    first = int(np.searchsorted(places, places[last] - size))
    i = min(range(first, last), key=lambda j: (total[j], -j), default=0)
    cuts = [places[last]]
    while i:
        cuts.append(places[i])
        i = previous[i]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; holds at most ``flush`` ids besides one document."""

    def __init__(self, size: int, end_id: int, sentence_ids: np.ndarray, block: int,
                 sentence_penalty: float, inner_penalty: float, stride: int, flush: int):
        self.size, self.end_id, self.sentence_ids = size, end_id, sentence_ids
        self.sentence_penalty, self.inner_penalty = sentence_penalty, inner_penalty
        self.stride, self.flush = min(stride, size), flush
        self.sequence = block << 32
        self.held: list[tuple] = []  # (document, ids before, ids, all its ids)
        self.count = 0

    def add(self, doc: int | None, ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, np.uint32(self.end_id))
        self.held.append((doc, 0, ids, len(ids)))
        self.count += len(ids)
        return self.cut(last=False) if self.count >= self.flush else []

    def _boundaries(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Allowed cuts and their penalties; sentence ends are thinned to one a stride."""
        sentences = np.flatnonzero(np.isin(ids, self.sentence_ids)) + 1
        slot = sentences * 8 // self.stride
        sentences = sentences[np.r_[True, slot[1:] != slot[:-1]]] if len(sentences) else sentences
        inner = np.arange(self.stride, len(ids), self.stride)
        places = np.concatenate([ends, sentences, inner])
        costs = np.repeat([0.0, self.sentence_penalty, self.inner_penalty],
                          [len(ends), len(sentences), len(inner)])
        order = np.lexsort((costs, places))
        places, costs = places[order], costs[order]
        keep = np.r_[True, places[1:] != places[:-1]]
        return places[keep], costs[keep]

    def cut(self, last: bool) -> list[tuple]:
        """Pieces of all windows that are settled; the rest stays for the next call."""
        if not self.held:
            return []
        ends = np.cumsum([len(d[2]) for d in self.held])
        stream = np.concatenate([d[2] for d in self.held])
        cuts = choose_cuts(*self._boundaries(stream, ends), self.size)
        if last:
            start, rest = (cuts[-2] if len(cuts) > 1 else 0), len(stream)
            cuts.pop()
            for power in range((rest - start).bit_length() - 1, -1, -1):
                if (rest - start) >> power & 1:
                    cuts.append((cuts[-1] if cuts else 0) + (1 << power))
        else:
            cuts.pop()
        return self._pieces(cuts, ends)

    def _pieces(self, cuts: list[int], ends: np.ndarray) -> list[tuple]:
        pieces, i, at = [], 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc, before, ids, total = self.held[i]
                inside = at - (int(ends[i]) - len(ids))
                length = min(cut, int(ends[i])) - at
                pieces.append((doc, before + inside, length, ids[inside:inside + length].tobytes(),
                               total, self.sequence, offset))
                at += length
                offset += length
                i += at == ends[i]
            self.sequence += 1
        if i < len(self.held) and at > int(ends[i]) - len(self.held[i][2]):
            doc, before, ids, total = self.held[i]
            inside = at - (int(ends[i]) - len(ids))
            self.held[i] = (doc, before + inside, ids[inside:], total)
        self.held = self.held[i:]
        self.count = sum(len(d[2]) for d in self.held)
        return pieces


_tokenizers: dict[str, WordTokenizer] = {}


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text", sentence_penalty: float = 4.0,
         inner_penalty: float = 64.0, stride: int = 256, flush: int = 4_000_000) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's;
    ``ids`` holds the piece's ids as little-endian 32-bit integers, and ``doc_tokens``
    all ids of the document with its end id. Documents keep the order in which the
    partitions hold them. Null and empty texts are the end id alone; repeated rows are
    packed once each. The tokenizer must be one that drops white space.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.setdefault(tokenizer_path, None) or WordTokenizer(tokenizer_path)
        _tokenizers[tokenizer_path] = tokenizer  # a worker serves many tasks
        vocabulary = tokenizer.tokenizer.get_vocab()
        marks = np.array([i for token, i in vocabulary.items()
                          if token.removesuffix("</w>").endswith(SENTENCE_ENDS)], dtype=np.uint32)
        packer = None
        for batch in batches:
            if packer is None and batch.num_rows:
                packer = Packer(size, end_id, marks, batch.column(2)[0].as_py(), sentence_penalty,
                                inner_penalty, stride, flush)
            ids, texts, _ = batch.columns
            step = np.cumsum(pc.binary_length(texts).fill_null(0)) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
            for low, high in pairwise(cuts):
                for doc, tokens in zip(ids[low:high].to_pylist(), tokenizer.encode(texts[low:high])):
                    yield from _batch(packer.add(doc, tokens))
        if packer:
            yield from _batch(packer.cut(last=True))

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.spark_partition_id())
    return rows.mapInArrow(packed, PIECES).withColumnRenamed("doc_id", id_col)


def _batch(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [field.split()[0] for field in PIECES.split(", ")]
    if pieces:
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*pieces), types)], names)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark, tables_dir: str) -> DataFrame:
    """The documents table packed into 4096-id sequences, ids given by their CRC-32."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return pack(docs, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
