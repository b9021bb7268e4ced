"""Exact byte-pair encoding in linear time, and decoding by an offset table.

A token sequence is what the merges would give exactly when each neighbouring
pair of tokens is compatible: no merge that comes earlier crosses their border.
The encoder takes the longest token at each place (found for all places by one
Aho-Corasick pass), checks it against the token before, tries shorter ones when
they clash, and steps back when none fits. Places that led nowhere are marked,
so each is tried once. The distinct pre-tokens of a slice of text take these
steps side by side, as arrays; very long ones are encoded one at a time.

A null text encodes as an empty list. Rows, their order and other columns stay
as they are; a column that already has the output's name is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.llm.byte_vocabulary import pre_tokens, vocabulary
from bazaarlens.llm.wordhash import distinct_spans, gather, pieces

_LONG = 512
_MEMO_BITS = 18


class LongestTokens:
    """An Aho-Corasick automaton over the reversed tokens.

    It reads a text from its end; after each byte, its state tells the longest
    token that starts there. States without longer tokens share the transitions
    of the state they fall back to.
    """

    def __init__(self, id_of: dict[bytes, int]):
        nodes = {text[at:]: 0 for text in id_of for at in range(len(text))}
        for n, end in enumerate(sorted(nodes, key=len), 1):
            nodes[end] = n
        depth, byte, above, self.token = (np.zeros(len(nodes) + 1, np.int32) for _ in range(4))
        for end, n in nodes.items():
            depth[n], byte[n], above[n], self.token[n] = len(end), end[0], nodes.get(end[1:], 0), id_of.get(end, -1)
        inner = np.unique(above)
        self.row = np.zeros(len(depth), np.int32)
        self.row[inner] = np.arange(len(inner))
        self.next = np.zeros((len(inner), 256), np.int32)
        back = np.zeros(len(depth), np.int32)
        has_row = np.isin(np.arange(len(depth)), inner)
        for level in np.split(np.arange(1, len(depth)), np.flatnonzero(np.diff(depth[1:])) + 1):
            if depth[level[0]] > 1:
                back[level] = self.next[self.row[back[above[level]]], byte[level]]
            self.next[self.row[above[level]], byte[level]] = level
            own = has_row[level]
            self.next[self.row[level[own]]] = self.next[self.row[back[level[own]]]]
            self.row[level[~own]] = self.row[back[level[~own]]]
            self.token[level] = np.where(self.token[level] < 0, self.token[back[level]], self.token[level])

    def find(self, text: np.ndarray, stop: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The longest token at each place of the words that end before ``stop``; 0 elsewhere."""
        longest = np.zeros(len(text), np.int32)
        order = np.argsort(-size, kind="stable")
        at, size = stop[order], -size[order]
        state = np.zeros(len(at), np.int32)
        for done in range(-int(size[0]) if len(size) else 0):
            left = np.searchsorted(size, -done)
            at = at[:left] - 1
            state = self.next[self.row[state[:left]], text[at]]
            longest[at] = self.token[state]
        return longest


class Encoder:
    """Encodes pre-tokens, given as bytes, to token ids."""

    def __init__(self, content: str):
        self.words = vocabulary(content)
        # A token's rank is the place of the merge that makes it; single bytes come first.
        self.made_by, self.rank = {}, {}
        for place, (left, right) in enumerate(self.words.merges):
            made = self.words.id_of[self.words.token[left] + self.words.token[right]]
            self.made_by.setdefault(made, (left, right))
            self.rank.setdefault((left, right), place)
        self.shorter = np.full(len(self.words.token), -1, np.int32)
        for text, i in self.words.id_of.items():
            size = len(text) - 1
            while size and text[:size] not in self.words.id_of:
                size -= 1
            if size:
                self.shorter[i] = self.words.id_of[text[:size]]
        self.compatible = lru_cache(maxsize=100_000)(self._compatible)

        self.longest = LongestTokens(self.words.id_of)
        self.size = np.array([len(text) for text in self.words.token])
        self.place = np.array([self._place(i) for i in range(len(self.size))])
        self.parts = np.array([self.made_by.get(i, (0, 0)) for i in range(len(self.size))])
        pairs = np.array([left * len(self.size) + right for left, right in self.rank] or [-1])
        order = np.argsort(pairs)
        self.pairs, self.pair_place = pairs[order], np.array([*self.rank.values()] or [0])[order]
        # Twice the pair, plus 1 if it is compatible; a new pair takes the place of an older one.
        self.memo = np.full(1 << _MEMO_BITS, -2)

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for text, i in self.words.id_of.items():
            finder.add_word(text.decode("latin-1"), (i, len(text)))
        finder.make_automaton()
        return finder

    def _place(self, token: int) -> int:
        return self.rank[self.made_by[token]] if token in self.made_by else -1

    def _compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is merged."""
        return bool(self._apart(np.array([left]), np.array([right]))[0])

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each ``left`` and ``right`` stay apart when their joined text is merged.

        The two are taken apart again, latest merge first. At each point the
        pieces that touch the border must not have a merge that would have run
        before the merge just undone.
        """
        apart = np.ones(len(left), bool)
        limit, asked = np.full(len(left), len(self.words.merges)), np.arange(len(left))
        while len(asked):
            pair = left * len(self.size) + right
            known = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            merged = (self.pairs[known] == pair) & (self.pair_place[known] < limit)
            apart[asked[merged]] = False
            on_left, on_right = self.place[left], self.place[right]
            # An equal merge further left runs first, so a tie counts as later.
            later = on_left > on_right
            limit = np.where(later, on_left, on_right + 1)
            left, right = np.where(later, self.parts[left, 1], left), np.where(later, right, self.parts[right, 0])
            more = ~merged & ((on_left >= 0) | (on_right >= 0))
            left, right, limit, asked = left[more], right[more], limit[more], asked[more]
        return apart

    def _remembered(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """As ``_apart``, for pairs that mostly occurred before."""
        pair = left * len(self.size) + right
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) & len(self.memo) - 1
        known = self.memo[slot]
        new = np.flatnonzero(known >> 1 != pair)
        known[new] = 2 * pair[new] + self._apart(left[new], right[new])
        self.memo[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def encode(self, text: bytes) -> list[int]:
        """Token ids of one pre-token."""
        if text in self.words.special:
            return [self.words.special[text]]
        longest = [-1] * (len(text) + 1)
        for end, (token, size) in self.finder.iter(text.decode("latin-1")):
            longest[end + 1 - size] = token  # longer matches end later
        token_bytes, compatible, shorter = self.words.token, self.compatible, self.shorter
        open_at = [True] * (len(text) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0:
                end = at + len(token_bytes[token])
                if open_at[end] and (not out or compatible(out[-1], token)):
                    break
                token = int(shorter[token])
            if token >= 0:
                out.append(token)
                at, token = end, longest[end]
            else:
                open_at[at] = False
                token = out.pop()
                at -= len(token_bytes[token])
        return out

    def encode_all(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens ``data[begin:begin + size]``, one after the other, and how many each has.

        The same steps as in ``encode``, one for every pre-token at a time.
        """
        text = gather(np.r_[data, np.uint8(0)], begin, size + 1)  # the byte between two keeps their places apart
        stop = np.cumsum(size + 1) - 1
        longest = self.longest.find(text, stop, size)
        open_at, before = np.ones(len(text), bool), np.full(len(text), -1)
        at, end_of = stop - size, stop
        token = longest[at].astype(np.int64)
        while len(at):
            last, end, shorter = before[at], at + self.size[token], self.shorter[token]
            fits = open_at[end]
            asked = np.flatnonzero(fits & (last >= 0))
            fits[asked] = self._remembered(last[asked], token[asked])
            before[end[fits]] = token[fits]
            stuck = ~fits & (shorter < 0)
            open_at[at[stuck]] = False
            token = np.where(fits, longest[end], np.where(stuck, last, shorter))
            at = np.where(fits, end, np.where(stuck, at - self.size[last], at))
            more = at < end_of
            at, token, end_of = at[more], token[more], end_of[more]
        taken = open_at & (before >= 0)
        return before[taken].astype(np.int32), np.diff(np.cumsum(taken)[stop], prepend=0)

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in order, and the position of each row's first id."""
        data, starts, rows = pre_tokens(column, list(self.words.special))
        first, which = distinct_spans(data, starts)
        begin, size = starts[first], starts[first + 1] - starts[first]
        alone = size > _LONG
        for text in self.words.special:
            like = np.flatnonzero(size == len(text))
            alone[like] |= (data[begin[like][:, None] + np.arange(len(text))] == np.frombuffer(text, np.uint8)).all(axis=1)
        table, short = self.encode_all(data, begin[~alone], size[~alone])
        others = [self.encode(data[at:at + n].tobytes()) for at, n in zip(begin[alone], size[alone], strict=True)]
        order = np.r_[np.flatnonzero(~alone), np.flatnonzero(alone)]
        sizes, at = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        sizes[order] = np.r_[short, np.array([len(own) for own in others], np.int64)]
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        table = np.concatenate([table, *(np.array(own, np.int32) for own in others)])
        return gather(table, at[which], sizes[which]), np.r_[0, np.cumsum(sizes[which])][rows]

    def lists(self, column: pa.Array) -> pa.Array:
        """Each row's token ids as a list."""
        ids, rows = self.ids(column)
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """One encoder per process: its tables and memo serve all batches of a task."""
    return Encoder(content)


@lru_cache(maxsize=1)
def offset_table(content: str) -> tuple[np.ndarray, np.ndarray]:
    """All token bytes in id order, and where each token starts in them."""
    token = vocabulary(content).token
    return np.frombuffer(b"".join(token), np.uint8), np.r_[0, np.cumsum([len(t) for t in token])]


def encode_column(content: str):
    """A column function from text to its list of token ids."""

    @F.arrow_udf("array<int>")
    def encoded(text: pa.Array) -> pa.Array:
        made = encoder(content)
        parts = [made.lists(text[start:end]) for start, end in pieces(text)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded


def decoded_texts(content: str, tokens: pa.Array) -> pa.Array:
    """The text of each list of token ids; broken UTF-8 becomes U+FFFD, null stays null."""
    data, starts = offset_table(content)
    out = []
    for row in tokens:
        if row.is_valid:
            ids = row.values.to_numpy(zero_copy_only=False)
            out.append(gather(data, starts[ids], starts[ids + 1] - starts[ids]).tobytes().decode(errors="replace"))
        else:
            out.append(None)
    return pa.array(out, pa.string())


def decode_column(content: str):
    """A column function from a list of token ids to text."""

    @F.arrow_udf("string")
    def decoded(tokens: pa.Array) -> pa.Array:
        return decoded_texts(content, tokens)

    return decoded


def encode(docs: DataFrame, vocabulary_content: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; special strings in a text are special tokens."""
    return docs.withColumn(into, encode_column(vocabulary_content)(F.col(text)))


def decode(docs: DataFrame, vocabulary_content: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the text that each list of token ids stands for; null stays null."""
    return docs.withColumn(into, decode_column(vocabulary_content)(F.col(ids)))


def round_trip(docs: DataFrame, vocabulary_content: str, text: str = "text", ids: str = "token_ids",
               back: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each text and the text decoded from them.

    Both steps run in one pass that hands on about a megabyte at a time.
    """
    docs = docs.drop(ids, back)
    place = docs.columns.index(text)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(vocabulary_content)
        for batch in batches:
            for start, end in pieces(batch.column(place)):
                part = batch.slice(start, end - start)
                tokens = made.lists(part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, decoded_texts(vocabulary_content, tokens)],
                                                 [*part.schema.names, ids, back])

    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(back, T.StringType())])
    return docs.mapInArrow(coded, schema)
