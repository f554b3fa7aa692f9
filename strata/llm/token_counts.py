"""Count tokens per section of a document, from one encoding of the whole text.

A text is encoded once, so tokens near a border are those that a model sees.
Byte-level tokens follow each other without gaps; their lengths add up to their
places in the text. Sections are intervals of the same text, and a sorted
search joins both. A token that crosses a border counts for the section that
holds its first byte (``rule="first"``) or its last one (``rule="last"``).

Sections are the lines of a text; a line's end belongs to the line. Nulls and
odd rows: a null or empty text has one section without tokens. Repeated rows
are counted repeatedly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import text_session, utf8

#: How a text is cut before byte pairs are merged; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = "doc_id long, section int, first_byte long, n_bytes long, n_tokens long"


class Vocabulary:
    """A byte-level vocabulary; its encoder is built once per task."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The encoder, and the length of every token in bytes."""
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = [len(x) for x in self.ranks]
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={}), sizes


def counted(vocabulary: Vocabulary, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = vocabulary.encoder()
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            rows, numbers, starts, lengths, counts = ([np.empty(0, np.int64)] for _ in range(5))
            for i, text in enumerate(batch.column("text").to_pylist()):
                part = data[offsets[i] : offsets[i + 1]]
                borders = np.concatenate([[0], np.flatnonzero(part == 10) + 1])
                ends = np.cumsum(sizes[np.array(encoder.encode_ordinary(text or ""), np.int64)])
                places = ends - 1 if rule == "last" else np.append(0, ends)[: len(ends)]
                held = np.searchsorted(places, np.append(borders, len(part) + 1))
                rows.append(np.full(len(borders), i))
                numbers.append(np.arange(len(borders)))
                starts.append(borders)
                lengths.append(np.diff(np.append(borders, len(part))))
                counts.append(np.diff(held))
            rows, numbers, starts, lengths, counts = map(np.concatenate, (rows, numbers, starts, lengths, counts))
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(rows)), "section": numbers.astype(np.int32), "first_byte": starts, "n_bytes": lengths, "n_tokens": counts})

    return run


def section_tokens(docs: DataFrame, vocabulary_path: str, rule: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and section with its place in the UTF-8 text and its number of tokens."""
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    text_session(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(counted(Vocabulary(vocabulary_path), rule), COUNTS)


def section_tokens_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
