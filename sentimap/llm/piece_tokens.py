"""Byte-pair encoding with the pieces of a SentencePiece model, and back to text.

Every prefix of a text has one last token that its encoding ends in.  A row of tokens is an
encoding exactly if each pair of neighbours stays apart when the two are encoded on their own.
So one pass over the matches of an automaton stores the last token of every prefix, and the ids
are read backwards from the end.  No queue of merges over the text is needed.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "▁"
#: Runs of Latin letters or of anything else, each with the spaces before it.
_CHUNK = re.compile("{0}*[A-Za-zÀ-ɏ]+|{0}*[^{0}A-Za-zÀ-ɏ]+|{0}+".format(_SPACE))
#: Encoded chunks and compared pairs that a worker remembers.
_CHUNKS_KEPT, _PAIRS_KEPT = 1 << 18, 1 << 19
#: Characters whose chunks are looked up together.
_AT_ONCE = 2_000_000

codecs.register_error("one mark a byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTokenizer:
    """Encoder and decoder with the ids and scores of a byte-pair model.

    The model must fall back to bytes and leave texts as they are, but for a space put before
    them; others are refused.  The file is read here once: executors get its pieces alone.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self._byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self._byte_ids)) or model.normalize(" ﬁ  a ") != "▁▁ﬁ▁▁a▁":
            raise ValueError("the model must fall back to bytes and leave texts as they are")
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self._ids = {model.id_to_piece(i): i for i in every if i not in special}
        self._ranks = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        self._surfaces = [b"" if model.is_control(i) else model.decode([i]).encode() if i in special
                          else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in every]
        for value, i in enumerate(self._byte_ids):
            self._surfaces[i] = bytes([value])
        self._in_chunks = all(_CHUNK.fullmatch(piece) for piece in self._ids)
        self._reset()

    def _reset(self) -> None:
        self._chunks, self._pairs, self._histories = {}, {}, {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_matches", "_pieces", "_chunks", "_pairs", "_histories")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    @cached_property
    def _pieces(self) -> dict[int, str]:
        return {i: piece for piece, i in self._ids.items()}

    @cached_property
    def _matches(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        return found

    def _history(self, token: int) -> tuple[list[float], list[str], list[str], bool]:
        """How a piece grows from its characters: the rank of each merge, the parts at its left and
        right edge before each merge, and whether the merges lead to the whole piece."""
        if token not in self._histories:
            parts, ranks = list(self._pieces[token]), []
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, at = min((self._ranks.get(a + b, inf), n) for n, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                ranks.append(rank)
                left.append(parts[0])
                right.append(parts[-1])
            self._histories[token] = [*ranks, inf], left, right, len(parts) == 1
        return self._histories[token]

    def _apart(self, first: int, second: int) -> bool:
        """Whether no merge joins parts of two neighbouring tokens.

        Both grow at once, the best merge first and the left one of equals.  A merge over the
        border wins if it is better than the next one on either side.
        """
        ranks_a, _, edge_a, _ = self._history(first)
        ranks_b, edge_b, _, _ = self._history(second)
        a = b = 0
        while True:
            over = self._ranks.get(edge_a[a] + edge_b[b], inf)
            if over < ranks_a[a] and over <= ranks_b[b] and over < inf:
                return False
            if ranks_a[a] == ranks_b[b] == inf:
                return True
            if ranks_a[a] <= ranks_b[b]:
                a += 1
            else:
                b += 1

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks in alphabetical order, so that each goes on from the prefixes it shares
        with the one before: a prefix keeps its last token, whatever follows."""
        pairs, last, sizes, before = self._pairs, [-1], [1], ""
        for chunk in sorted(chunks):
            shared = 0
            for x, y in zip(before, chunk):
                if x != y:
                    break
                shared += 1
            new, before = len(chunk) - shared, chunk
            last[shared + 1:], sizes[shared + 1:] = [-1] * new, [1] * new
            for end, (token, size) in self._matches.iter(chunk):
                end += 1
                if end > shared and last[end] < 0:
                    key = last[end - size], token
                    fits = pairs.get(key)
                    if fits is None:
                        fits = pairs[key] = self._history(token)[3] and (key[0] < 0 or self._apart(*key))
                    if fits:
                        last[end], sizes[end] = token, size
            out, at = [], len(chunk)
            while at:
                if last[at] >= 0:
                    out.append(last[at])
                else:  # no piece holds this character
                    out += [self._byte_ids[b] for b in reversed(chunk[at - 1].encode("utf-8", "replace"))]
                at -= sizes[at]
            out.reverse()
            self._chunks[chunk] = out
        if len(pairs) > _PAIRS_KEPT:
            pairs.clear()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of each text, without marks for its begin and end; none for NULL and empty texts."""
        waiting, size = [], 0
        for text in chain(texts, [...]):
            if text is not ...:
                marked = _SPACE + text.replace(" ", _SPACE) if text else ""
                waiting.append(_CHUNK.findall(marked) if self._in_chunks else [marked] if text else [])
                size += len(marked)
            if text is ... or size > _AT_ONCE:
                self._learn({c for c in set(chain.from_iterable(waiting)) if c not in self._chunks})
                for chunks in waiting:
                    yield list(chain.from_iterable(map(self._chunks.__getitem__, chunks)))
                waiting, size = [], 0
                if len(self._chunks) > _CHUNKS_KEPT:
                    self._chunks.clear()

    def encode(self, text: str | None) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: Sequence[int]) -> str:
        """Text of some ids.  Control tokens give nothing, a byte outside UTF-8 gives U+FFFD, and a
        space that opens the first piece is taken away."""
        surfaces = [self._surfaces[i] for i in ids]
        first = next((n for n, s in enumerate(surfaces) if s), None)
        if first is not None and self._pieces.get(ids[first], "").startswith(_SPACE):
            surfaces[first] = surfaces[first][1:]
        return b"".join(surfaces).decode("utf-8", "one mark a byte")


def encoded(tokenizer: Broadcast[PieceTokenizer], text: Column) -> Column:
    """``ids, text``: the ids of a text and the text that they decode to; NULL counts as empty."""

    @F.pandas_udf("ids array<int>, text string")
    def both_ways(texts: pd.Series) -> pd.DataFrame:
        ids = list(tokenizer.value.encode_all(texts))
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series([tokenizer.value.decode(i) for i in ids], dtype=object)})

    return both_ways(text)
