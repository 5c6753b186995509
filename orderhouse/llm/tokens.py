"""Token counts and token ids of whole texts, computed in Arrow batches.

Texts of any length are walked in slices cut where the tokenizer itself always
starts a new word (a single space between two characters that aren't space), so
memory follows the slice, not the text, and the ids stay those of the whole text.
Only lengths (or the ids a caller asks for) leave the function.

Null texts count as empty and have 0 tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                r"""|\s+(?!\S)|\s+""")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
LONG_GAP = 200_000          # white space in a row that tiktoken's splitter may not survive
_LONG_GAP = re.compile(rf"\s{{{LONG_GAP}}}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> tuple[str, bytes]:
    """Kind and content of a vocabulary file, to be shipped with the tasks.

    The content travels with the function, so executors need no copy of the
    file.  Paths with a scheme are read by Spark, plain ones by the driver.
    """
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    else:
        with open(path, "rb") as file:
            content = file.read()
    return ("pieces" if path.endswith(".model") else "bpe"), content


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut before single spaces."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _byte_of_letter() -> dict[str, int]:
    """The letters byte-level vocabularies write for bytes.

    Printable bytes stand for themselves; the others take the code points from
    256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their ids, if merging by lowest id is merging by rule order."""
    vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    made = [vocab["".join(pair)] for pair in merges]
    if any(x >= y for x, y in zip(made, made[1:])):
        return None
    letters = _byte_of_letter()
    return {bytes(map(letters.__getitem__, token)): i
            for token, i in vocab.items() if token not in special}


class ByteEncoder:
    """Byte-level BPE; ids as little-endian unsigned 32-bit bytes.

    Runs on tiktoken, several times faster than the tokenizers library on the
    same vocabulary and with the same ids.  Slices with very long runs of white
    space go to the library itself.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], content: bytes):
        from tiktoken import Encoding

        self.model = Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens=special)
        self.content = content

    @cached_property
    def library(self) -> PlainEncoder:
        return PlainEncoder("bpe", self.content)

    def _parts(self, text: str) -> Iterator[np.ndarray]:
        for part in slices(text):
            if len(part) >= LONG_GAP and _LONG_GAP.search(part):
                yield np.frombuffer(self.library.ids(part), "<u4")
            elif part:
                yield self.model.encode_to_numpy(part, allowed_special="all")

    def ids(self, text: str) -> bytes:
        return b"".join(ids.astype("<u4", copy=False).tobytes() for ids in self._parts(text))

    def count(self, text: str) -> int:
        return sum(map(len, self._parts(text)))


class PlainEncoder:
    """Whole-text encoding for tokenizers whose word boundaries aren't known to be safe."""

    def __init__(self, kind: str, content: bytes):
        if kind == "pieces":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self._ids = lambda text: model.encode(text)
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(content.decode("utf-8"))
            self._ids = lambda text: model.encode(text, add_special_tokens=False).ids

    def ids(self, text: str) -> bytes:
        return np.array(self._ids(text), dtype="<u4").tobytes()

    def count(self, text: str) -> int:
        return len(self._ids(text))


@lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> ByteEncoder | PlainEncoder:
    """The worker's encoder; it is kept between the batches and tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    if kind == "bpe":
        spec = json.loads(content)
        splitter = spec.get("pre_tokenizer") or {}
        if (splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
                and splitter.get("use_regex", True) and not spec.get("normalizer")
                and not any(" " in t["content"] or t["lstrip"] or t["rstrip"]
                            or t["single_word"] for t in spec["added_tokens"])):
            if ranks := _merge_ranks(spec):
                return ByteEncoder(ranks, {t["content"]: t["id"] for t in spec["added_tokens"]},
                                   content)
    return PlainEncoder(kind, content)


def token_count(text: Column | str, tokenizer: tuple[str, bytes]) -> Column:
    """Number of tokens of each text, without special begin or end tokens."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(*tokenizer)
        for batch in batches:
            yield pa.array([encode.count(t.as_py() or "") for t in batch], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of ``docs`` with these names are replaced.  File splits give each
    task a like number of bytes, and inside a task the encoder walks long texts
    slice by slice.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path)
    counted = docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce(text, F.lit(""))).cast("long"),
        "n_tokens": token_count(F.col(text), tokenizer),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
