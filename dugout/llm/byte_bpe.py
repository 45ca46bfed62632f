"""Byte-level byte-pair encoding and decoding from a file of ranks.

The ranks name each token by its bytes. The tokenizers library works on
characters, so every byte gets a visible character of its own: printable ones
stand for themselves, the others for the characters from 256 on. The merges
that the library needs follow from the ranks. Decoding turns ids back into
bytes and joins them before reading characters, because one character can be
split over several tokens.
"""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.llm.text import slices, with_columns

#: How texts are cut before merging: contractions, words, numbers, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _latin_pattern() -> re.Pattern[str]:
    """``PATTERN`` with its classes written out for the first 256 characters, for the faster ``re`` module."""
    letters, numbers = ("".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind) for kind in "LN")
    space = "\t-\r \x85\xa0"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+")



def byte_characters() -> list[str]:
    """The character that stands for each of the 256 bytes."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> bytes:
    """The content of a file of ranks: one token a line, base64 of its bytes and its id."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[bytes, ...]:
    """The bytes of every id; ids that the file doesn't name have none."""
    named = {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks.splitlines())}
    return tuple(named.get(i, b"") for i in range(max(named) + 1))


def tokenizer_definition(ranks: bytes, pattern: str = PATTERN) -> str:
    """The tokenizers library's JSON for a file of ranks."""
    letters = byte_characters()
    tokens = {t: i for i, t in enumerate(token_bytes(ranks)) if t}
    shown = {t: "".join(letters[b] for b in t) for t in tokens}
    merges = []
    for token, rank in sorted(tokens.items(), key=lambda x: x[1]):
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            pairs = [tokens.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            at = pairs.index(min(pairs))
            if pairs[at] >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append([shown[parts[0]], shown[parts[1]]])
    return json.dumps(
        {
            "version": "1.0",
            "added_tokens": [],
            "pre_tokenizer": {
                "type": "Sequence",
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False},
                    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
                ],
            },
            "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
            "model": {"type": "BPE", "vocab": {shown[t]: i for t, i in tokens.items()}, "merges": merges, "byte_fallback": False, "fuse_unk": False, "ignore_merges": False},
        }
    )


class _Memory(dict[str, bytes]):
    """The ids of words met so far; others are looked up in the memory before this one, or computed."""

    def __init__(self, compute: Callable[[str], bytes], before: dict[str, bytes]):
        self.compute, self.before = compute, before

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.before.get(word) or self.compute(word)
        return ids


class Encoder:
    """A tokenizers definition that merges each distinct word once while it is remembered.

    The words are the matches of the split pattern. Few of them make up most of
    a corpus. When more than ``limit`` are known, a new memory begins, which
    takes over the words that it meets from the last one. A text that holds the
    string of a special token is left to the library as a whole, unless
    ``special_as_text`` makes it ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False, limit: int = 150_000):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)["pre_tokenizer"]
        pattern = next((s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"), PATTERN)
        self.split, self.merge = regex.compile(pattern).findall, self.tokenizer.model.tokenize
        self.split_latin = _latin_pattern().findall if pattern == PATTERN else self.split
        self.letters = dict(enumerate(byte_characters()))
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Memory(self._ids, {})
        self.limit = limit

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split(text)
        return self.split_latin(text)

    def _ids(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.letters)
        return array("i", [token.id for token in self.merge(shown)]).tobytes()

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for low, high in slices(texts):
            if len(self.known) > self.limit:
                self.known = _Memory(self._ids, dict(self.known))
            for text in texts[low:high]:
                if text and any(s in text for s in self.special):
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
                else:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, self._words(text or ""))), np.int32)


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> Encoder:
    """One encoder a Python process for each definition, so its words stay known from task to task."""
    return Encoder(definition)


def _encoding(ranks: bytes, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    definition = tokenizer_definition(ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        sizes = np.array([len(t) for t in token_bytes(ranks)], np.int32)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in slices(texts):
                ids = list(encoder(texts[low:high]))
                borders = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids)
                ends = np.cumsum(sizes[flat], dtype=np.int64)
                starts = ends - sizes[flat]
                begin = np.append(starts, ends[-1:] if len(ends) else 0)[borders[:-1]]
                starts = (starts - np.repeat(begin, np.diff(borders))).astype(np.int32)
                out = batch.slice(low, high - low)
                for name, values in (("ids", flat), ("offsets", starts)):
                    out = out.append_column(name, pa.ListArray.from_arrays(pa.array(borders), pa.array(values)))
                yield out

    return run


def _decoding(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in batches:
            column = batch.column("ids")
            values = [b"".join(map(table.__getitem__, ids.values.to_pylist())) if ids.is_valid else b"" for ids in column]
            yield batch.append_column("decoded", pa.array(values, pa.binary()))

    return run


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``docs`` (column ``text``) with ``ids``, and ``offsets``: the byte at which each token starts.

    Null and empty texts have no tokens. Special tokens are neither added nor
    read. Columns named ``ids`` or ``offsets`` are replaced.
    """
    docs = docs.drop("ids", "offsets")
    return docs.mapInArrow(_encoding(read_ranks(ranks_path), pattern), with_columns(docs, "ids array<int>, offsets array<int>"))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (column ``ids``) with ``decoded``: the bytes that the ids stand for, empty for null.

    The bytes are whole texts again, also where tokens split a character; cast
    them to string to read them. An id that the ranks lack raises an error.
    """
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(_decoding(read_ranks(ranks_path)), with_columns(tokens, "decoded binary"))


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``decode(encode(docs))`` in one pass, so a task needs one Python worker and the ids cross to it once."""
    ranks = read_ranks(ranks_path)
    docs = docs.drop("ids", "offsets", "decoded")
    encoding, decoding = _encoding(ranks, pattern), _decoding(ranks)
    return docs.mapInArrow(lambda batches: decoding(encoding(batches)), with_columns(docs, "ids array<int>, offsets array<int>, decoded binary"))
