"""Token counts of whole texts, for budgets and length limits, without keeping the tokens.

Arrow batches are re-cut so that each holds about the same number of bytes, and a long text is
encoded in pieces that begin at white space after a non-space character.  Neither tokenizer family
joins text across such a place, so the pieces' counts add up to the whole text's count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.words import slabs

PIECE_CHARS = 1 << 16
#: How byte-level BPE splits text before merging: contractions, words, numbers, marks, spaces.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranked(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes with ranks, if it is plain byte-level BPE whose ids follow the merges."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if not plain or spec.get("normalizer") or model.get("type") != "BPE" or model.get("ignore_merges"):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"].get(m, -1) for m in merged]
    if ids != list(range(256, 256 + len(ids))):
        return None
    to_byte = byte_alphabet()
    return {bytes(to_byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}


@lru_cache(maxsize=4)
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``.json`` (tokenizers) or ``.model``
    (sentencepiece) file.

    Special strings inside texts count as the file's library treats them by default.  Byte-level BPE
    files run on tiktoken, which gives the same tokens about eight times as fast.
    """
    if path.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = spec["added_tokens"]
    exact = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
    if exact and (ranks := _ranked(spec)):
        import tiktoken

        special = {t["content"]: t["id"] for t in added}
        encoding = tiktoken.Encoding("counts", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cuts a text where white space follows a non-space character, every ``size`` characters or later.

    A text without such a place stays whole.
    """
    cuts, at = [0], size
    while at < len(text) and (found := _BOUNDARY.search(text, at)):
        cuts.append(found.start())
        at = found.start() + size
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def count_tokens(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 1024) -> DataFrame:
    """Per row: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a vocabulary file that every machine has.  A null text is empty and
    has no tokens; no begin, end or padding tokens are counted, and nothing is truncated.
    """
    splits = not tokenizer.endswith(".model")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for slab in slabs(batches, "text"):
            column = slab.column("text").fill_null("")
            parts = [pieces(t) if splits and len(t) > PIECE_CHARS else [t] for t in column.to_pylist()]
            tokens = np.array(counter([p for text in parts for p in text]), dtype=np.int64)
            starts = np.cumsum([0] + [len(text) for text in parts[:-1]])
            total = np.add.reduceat(tokens, starts) if len(tokens) else tokens
            sizes = pc.cast(pc.binary_length(column), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [slab.column("key"), sizes, pa.array(total), pa.array(total > limit)],
                names=[key, "n_bytes", "n_tokens", "over_limit"],
            )

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
