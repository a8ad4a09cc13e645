"""Byte-pair encoding of texts by a table of ranked merges, and decoding.

Spark cuts the texts into words; a short function in its tasks merges the bytes
of each different word once per batch of rows.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.expressions import with_table
from stockroom.sources.tables import read_table

#: Unicode white space, which Java's own class leaves out.
SPACE = r"\t-\r \u0085   -     　"
#: How texts are cut into words before merging, in the notation of Java.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

TEXTS_PER_BLOCK = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "token_ids"
) -> DataFrame:
    """Add the token ids of every whole text; a null text counts as empty.

    All columns and rows are kept; an existing column named ``out`` is replaced.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, ranks)

    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    return docs.withColumn(out, F.arrow_udf(encoded, "array<int>")(words))


def encode_batch(texts: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """Token ids of texts that are given as lists of words.

    Besides the ids, a task holds the different words of the batch and a few
    numbers for each word of one block of texts.
    """
    known: dict[bytes, list[int | None]] = {}

    def encode_block(block: pa.Array) -> pa.Array:
        words = block.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_pylist()
        for word in different:
            if word not in known:
                known[word] = encode_word(word, ranks)
        ids = pa.array([known[word] for word in different], pa.list_(pa.int32())).take(words.indices)
        ends = np.append(0, np.cumsum(pc.list_value_length(ids)))
        last_words = np.append(0, np.cumsum(pc.list_value_length(block)))
        return pa.ListArray.from_arrays(pa.array(ends[last_words], pa.int32()), ids.flatten())

    starts = range(0, max(len(texts), 1), TEXTS_PER_BLOCK)
    return pa.concat_arrays([encode_block(texts.slice(start, TEXTS_PER_BLOCK)) for start in starts])


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int | None]:
    """Token ids of one word: merge the pair of lowest rank, leftmost first, until no pair has a rank.

    Pairs wait in a heap, so the time hardly grows faster than the word.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The end of the piece that starts at each byte, 0 if none does, and the start of the piece before it.
    end, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, middle, stop = heappop(pairs)
        if end[start] != middle or end[middle] != stop:
            continue
        end[start], end[middle], before[stop] = stop, 0, start
        neighbours = [(before[start], start, stop)] if start else []
        if stop < size:
            neighbours.append((start, stop, end[stop]))
        for left, cut, right in neighbours:
            rank = ranks.get(word[left:right])
            if rank is not None:
                heappush(pairs, (rank, left, cut, right))
    return [ranks.get(word[start:stop]) for start, stop in enumerate(end) if stop]


def decode_ids(docs: DataFrame, pieces: dict[int, bytes], ids_col: str, out: str) -> DataFrame:
    """Add the bytes that an array of ids stands for, given the bytes of every id."""
    texts = [pieces.get(i, b"").decode("latin-1") for i in range(max(pieces, default=-1) + 1)]
    table = docs.sparkSession.createDataFrame([(texts,)], "pieces array<string>").scalar()

    def joined(piece: Column) -> Column:
        parts = F.transform(F.col(ids_col), lambda i: piece[i])
        return F.encode(F.array_join(parts, ""), "ISO-8859-1")

    return with_table(docs, table, out, joined)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    ``ids_sha256`` covers the ids as little-endian 32-bit integers and
    ``decoded_sha256`` the decoded bytes.  The rank file is read from
    ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
    """
    folder_of_ranks = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder_of_ranks, "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).select("doc_id", "token_ids")
    numbered = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
    tokens = {rank: token for token, rank in ranks.items()}
    both = decode_ids(decode_ids(encoded, numbered, "token_ids", "numbers"), tokens, "token_ids", "bytes")
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("numbers", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
