"""Token counts of whole texts by table lookup, without moving words between tasks."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm.common import slices

#: Byte-level tokenizers never merge across a space before a visible character.
_CHUNK = re.compile(r" (?=\S)")


class _SpaceRun(Exception):
    """A text has white space after a space, so single spaces do not cut it into chunks."""


class ChunkLengths(dict):
    """Token counts of chunks: a fixed table of frequent ones, then a cache of the others."""

    def __init__(self, tokenizer: str, frequent: dict[str, int], limit: int):
        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, chunk: str) -> int:
        if not chunk or chunk[0].isspace():
            raise _SpaceRun
        n = self.encoded(" " + chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[chunk] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return self.encoded(text)
        first, *others = text.split(" ")
        try:
            return self.encoded(first) + sum(map(self.__getitem__, others))
        except _SpaceRun:
            first, *others = _CHUNK.split(text)
            return self.encoded(first) + sum(map(self.__getitem__, others))


@functools.lru_cache(maxsize=1)
def _worker_lengths(tokenizer: str, frequent: tuple[tuple[str, int], ...], limit: int) -> ChunkLengths:
    """The table of this Python worker; it lives on between tasks."""
    return ChunkLengths(tokenizer, dict(frequent), limit)


def frequent_chunks(texts: DataFrame, size: int, per_task: int = 4096) -> list[str]:
    """The most frequent chunks of all texts, at most ``size``.

    Each task counts its own texts in bounded memory and reports its ``per_task`` most
    frequent chunks; only these reports are added up. The list is a table for speed: what it
    misses is encoded on first use.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    seen.update(text.split(" ") if text else ())
                if len(seen) > 50 * per_task:
                    seen = Counter(dict(seen.most_common(10 * per_task)))
        top = [(c, n) for c, n in seen.most_common(per_task) if n > 1 and c and len(c) <= 64 and not c[0].isspace()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["chunk", "n"]
        )

    counts = texts.mapInArrow(tally, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    return [r.chunk for r in counts.orderBy(F.desc("n"), "chunk").limit(size).collect()]


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *,
    table_size: int = 50_000, cache_chunks: int = 500_000,
) -> DataFrame:
    """Count the tokens of every whole text as the ``tokenizers`` library does.

    ``tokenizer`` is the content of a byte-level tokenizer JSON file. Returns ``doc_id`` and
    ``n_tokens``. The lengths of the ``table_size`` most frequent chunks are broadcast; each
    worker encodes any other chunk once and remembers ``cache_chunks`` of them. Both bounds
    set memory and speed, not results. No text or word is shuffled.

    Null and empty texts have no tokens; no begin, end or padding tokens are added, and
    special tokens written in a text count as one. Repeated rows are counted each.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    local = ChunkLengths(tokenizer, {}, table_size)
    table = tuple((c, local[c]) for c in frequent_chunks(texts, table_size))
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker_lengths(*sent.value, cache_chunks)
        for batch in batches:
            for part in slices(batch):
                n = [lengths.count(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")
