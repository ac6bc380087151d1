"""Token counts by greedy longest match, in one pass over each word."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crewpay.llm.token_ids import byte_of

# Words whose counts a task remembers.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    The vocabulary is a trie. Each node has a failure link to the node that
    matching goes on from when no child fits, and the number of pieces that are
    then complete. So no piece is built and no byte is read twice. All single
    bytes must be in the vocabulary.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = sorted({bytes([b]) for b in range(256)} | set(vocabulary) - {b""}, key=len)
        self._child: dict[int, int] = {}
        self._fail, self._popped = [0], [0]
        nodes: dict[bytes, int] = {b"": 0}
        whole = set(pieces)
        # By length, so that every shorter prefix of any piece is linked first.
        for prefix in sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=len):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            node = nodes[prefix] = len(self._fail)
            if prefix in whole:
                fail, popped = 0, 1
            else:
                fail, popped = self._fail[parent], self._popped[parent]
                while (fail << 8 | byte) not in self._child:
                    popped += self._popped[fail]
                    fail = self._fail[fail]
                fail = self._child[fail << 8 | byte]
            self._child[parent << 8 | byte] = node
            self._fail.append(fail)
            self._popped.append(popped)

    def count(self, word: bytes) -> int:
        child, fail, popped = self._child, self._fail, self._popped
        node = total = 0
        for byte in word:
            while (following := child.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = following
        while node:
            total += popped[node]
            node = fail[node]
        return total


def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file."""
    byte = byte_of()
    return [bytes(byte[c] for c in piece) for piece in json.loads(tokenizer_json)["model"]["vocab"]]


def count_pieces(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every whole text of
    ``docs(doc_id, text)``. Words are split at white space and matched with one
    space before them; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = shared.value, {}
        for batch in batches:
            words, pieces = [], []
            for text in batch.column("text"):
                split = (text.as_py() or "").split()
                total = 0
                for word in split:
                    n = known.get(word)
                    if n is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        n = known[word] = counter.count(b" " + word.encode("utf-8", "replace"))
                    total += n
                words.append(len(split))
                pieces.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                ["doc_id", "n_words", "n_pieces"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")
