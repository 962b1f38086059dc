"""Conversations as training examples: one text each, its tokens, and which of them to learn."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from lakeload.llm.common import slices

#: Marks around the parts of a turn: <|turn|>role<|text|>text<|end|>
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


class ChatTemplate:
    """Renders turns as one text and reads them back.

    The marks are added to the tokenizer as special tokens, numbered after its own, so no token
    spans the border of a text. Nothing inside a role or text may act as a mark or as another
    special token: each such string gets a backslash after its first character, and one more if
    backslashes stand there already. Reading back takes one away, which gives the original again.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        controls = sorted(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        if any(a[0] in b[1:] for a in controls for b in controls):
            raise ValueError("special tokens must not overlap")
        self._control = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls))

    def escape(self, text: str) -> str:
        return self._control.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda found: found[0][0] + found[0][2:], text)

    def render(self, turns: Sequence[dict], learn: Sequence[str]) -> tuple[str, np.ndarray]:
        """The conversation's text, and where in it (start, end) the texts to learn lie."""
        parts, spans, at = [], [], 0
        for turn in turns:
            head, text = f"{TURN}{self.escape(turn['role'])}{TEXT}", self.escape(turn["text"])
            if turn["role"] in learn:
                spans.append((at + len(head), at + len(head) + len(text)))
            parts += head, text, END
            at += len(head) + len(text) + len(END)
        return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, text: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the whole text, and a mask of those that lie in the sorted ``spans``."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        tokens = np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2)
        first = np.searchsorted(tokens[:, 1], spans[:, 0], "right")
        after = np.searchsorted(tokens[:, 0], spans[:, 1], "left")
        steps = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(after, minlength=len(tokens) + 1)
        return np.array(encoded.ids, "<u4"), np.cumsum(steps)[:-1].astype(np.uint8)

    def turns(self, text: str) -> list[dict]:
        return [{"role": self.unescape(role), "text": self.unescape(said)} for role, said in _TURN.findall(text)]

    def learnt(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts of the tokens under the mask, one for each run of them."""
        edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
        runs = (ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2]))
        return [self.unescape(self.tokenizer.decode(run, skip_special_tokens=False)) for run in runs]


@functools.lru_cache(maxsize=1)
def _template(vocabulary: str) -> ChatTemplate:
    """The template of this Python worker; it lives on between tasks."""
    return ChatTemplate(vocabulary)


def format_conversations(
    turns: DataFrame, vocabulary: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", *, learn: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each conversation as one text, encode it once and mask the tokens to learn.

    ``vocabulary`` is the content of a tokenizer JSON file; the marks of :class:`ChatTemplate` take
    the three ids after its last one. Returns one row per conversation: ``conv_id``, ``text``,
    ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``loss_mask`` (one byte per
    token: 1 inside a text of a role in ``learn``, else 0). The mask comes from binary searches of
    the texts' spans in the tokens' offsets.

    Turns are ordered by ``turn_col`` (null first), equal ones by role and text. Null roles and
    texts count as empty, and repeated rows as turns of their own. Rows without a conversation id
    form one conversation. A conversation has to fit into one row.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    whole = turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), *text))).alias("turns")
    )
    sent = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(sent.value)
        for part in (part for batch in batches for part in slices(batch, 64)):
            texts, spans = zip(*(template.render(said, learn) for said in part.column(1).to_pylist()))
            found = [template.encode(*x) for x in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
                ["conv_id", "text", "token_ids", "loss_mask"],
            )

    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(encode, f"conv_id {kind}, text string, token_ids binary, loss_mask binary")


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted conversations back, as a check on what a model is given.

    Adds ``turns`` (role and text of each, from the text) and ``learnt`` (the texts under the loss
    mask, from the tokens). Texts that are empty leave nothing under the mask.
    """
    sent = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(sent.value)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for part in (part for batch in batches for part in slices(batch, 64)):
            _, texts, ids, masks = (column.to_pylist() for column in part.columns)
            learnt = [template.learnt(np.frombuffer(i, "<u4"), np.frombuffer(m, np.uint8)) for i, m in zip(ids, masks)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([template.turns(t) for t in texts], kind), pa.array(learnt, pa.list_(pa.string()))],
                [*part.schema.names, "turns", "learnt"],
            )

    rows = formatted.select("conv_id", "text", "token_ids", "loss_mask")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(read, f"{kinds}, turns array<struct<role string, text string>>, learnt array<string>")
