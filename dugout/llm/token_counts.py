"""Token counts of whole texts under a sentencepiece or tokenizers model.

Only lengths leave the encoder. Texts are encoded in batches of about equal
bytes. A very long text is cut into parts where a word starts: no token
reaches over such a place, so the counts of the parts add up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.llm.byte_bpe import shared_encoder
from dugout.llm.text import slices

#: Longer texts are cut into parts of at least this many characters.
PART_CHARS = 1 << 16

# A space after a visible character, with more text to come. The model puts a
# space before every text it is given, so the cut takes one away. It writes
# spaces as U+2581, which can stand in a text as well.
_WORD_START = re.compile(r"(?<=[^ \u2581]) (?! *\Z)")


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` cut at the first word start after every ``size`` characters."""
    out, low = [], 0
    while len(text) - low > size and (cut := _WORD_START.search(text, low + size)):
        out.append(text[low : cut.start()])
        low = cut.end()
    return [*out, text[low:]]


@lru_cache(maxsize=2)
def _sentencepiece(model: bytes) -> Callable[[list[str]], Iterator[int]]:
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model).encode

    def count(texts: list[str | None]) -> Iterator[int]:
        for low, high in slices(texts):
            cut = [parts(t or "") for t in texts[low:high]]
            lengths = map(len, encode([p for own in cut for p in own], num_threads=1))
            for own in cut:
                yield sum(next(lengths) for _ in own)

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    A path ending in ``.model`` names a sentencepiece model whose tokens hold
    spaces only at their start; any other a byte-level definition of the
    tokenizers library. No tokens are added; ``over_limit`` marks more than
    ``limit`` tokens. Null and empty texts have none.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    pieces = model_path.endswith(".model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _sentencepiece(model) if pieces else lambda texts: map(len, shared_encoder(model.decode())(texts))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = list(counter(texts))
            size = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
