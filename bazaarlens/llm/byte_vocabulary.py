"""Byte-level BPE vocabularies and their pre-tokens.

The tokenizer file is read once by the caller; its content travels to the
tasks, which need no copy of the file. Texts are cut into pre-tokens for a
whole Arrow column at once: the split rule only looks at runs of letters,
numbers, white space and other characters.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from bazaarlens.llm.wordhash import utf8

_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = range(5)
_classes = np.full(0x110000, _UNKNOWN, np.uint8)


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file, reduced to what the tasks need."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    merges = [m if isinstance(m, str) else " ".join(m) for m in whole["model"]["merges"]]
    special = {t["content"]: t["id"] for t in whole["added_tokens"]}
    return json.dumps({"vocab": whole["model"]["vocab"], "merges": merges, "special": special})


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the other bytes, in order, as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """``token[id]`` is a token's bytes, ``merges`` the pairs of ids in merge order."""

    def __init__(self, content: str):
        whole = json.loads(content)
        alphabet = _byte_alphabet()
        as_bytes = lambda text: bytes(alphabet[c] for c in text)
        ids = {as_bytes(text): i for text, i in whole["vocab"].items() if text not in whole["special"]}
        self.special = {text.encode(): i for text, i in whole["special"].items()}
        self.id_of = ids
        self.token = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in [*ids.items(), *self.special.items()]:
            self.token[i] = text
        self.merges = [tuple(ids[as_bytes(side)] for side in pair.split(" ")) for pair in whole["merges"]]


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """One vocabulary per process."""
    return Vocabulary(content)


def _classify(points: np.ndarray) -> np.ndarray:
    """Class of each code point, as the byte-level pre-tokenizer sees it."""
    found = _classes[points]
    if (found == _UNKNOWN).any():
        from tokenizers.pre_tokenizers import ByteLevel
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for point in np.unique(points[found == _UNKNOWN]).tolist():
            joins = [len(split(known + chr(point))) == 1 for known in "a1!"]
            _classes[point] = (_LETTER if joins[0] else _NUMBER if joins[1] else _OTHER if joins[2] else _SPACE)
        found = _classes[points]
    return found


def pre_tokens(column: pa.Array, special: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the column, ascending starts of its pre-tokens with the end of the
    last one, and for each row the position of its first pre-token.

    Runs of one class are pre-tokens, with these exceptions: one space goes with
    the run after it; white space before a word is cut before its last
    character; 's 't 're 've 'm 'll 'd after anything but a space stand alone;
    and special strings are never cut.
    """
    data, rows = utf8(column)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    size = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    byte_at = np.r_[0, np.cumsum(size)]
    cuts, held = [rows], []
    for text in special:
        at = raw.find(text)
        while at >= 0:
            if rows[np.searchsorted(rows, at, "right")] >= at + len(text):
                held.append((at, at + len(text)))
            at = raw.find(text, at + len(text))
    if held:
        cuts.append(np.array(held).ravel())
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(byte_at, np.concatenate(cuts))] = True

    kind = _classify(points)
    starts = np.flatnonzero(edge[:-1] | np.r_[True, kind[1:] != kind[:-1]][:len(points)])
    ends = np.r_[starts[1:], len(points)][:len(starts)]
    kind = kind[starts]
    token = np.zeros(len(points) + 1, bool)
    token[starts] = token[len(points)] = True
    before_word = (kind == _SPACE) & ~edge[ends]  # white space with a word, number or sign behind it
    last = ends[before_word] - 1
    token[last] = True
    spaces = last[points[last] == 32]
    token[spaces + 1] = False
    marks = starts[(ends - starts == 1) & (kind == _OTHER)]
    marks = marks[(points[marks] == 39) & token[marks] & ~edge[marks + 1]]
    if len(marks):
        padded = np.r_[points, 0, 0]
        one, two = padded[marks + 1], padded[marks + 2]
        two[edge[marks + 2 - (marks + 2 > len(points))]] = 0
        pair = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        single = np.isin(one, [ord(c) for c in "stmd"])
        token[marks[single | pair] + 1] = False
        token[marks[single] + 2] = True
        token[marks[pair] + 3] = True
    found = byte_at[np.flatnonzero(token)]
    for low, high in held:
        found = found[(found <= low) | (found >= high)]
    return data, found, np.searchsorted(found, rows)
