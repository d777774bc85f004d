"""Token ids packed into the fewest bits, in blocks that can be read one by one.

A token table is a folder of Parquet files. Each row is a block: its documents' ids and token counts, the token
offset of the block within its run of blocks, and the packed ids. Blocks follow the order of ``doc_id``; a run is
what one task wrote, named by its first document.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.llm.words import Memo
from barwise.session import scratch_path

BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = ("run_id long, run_tie long, block_start long, bits int, doc_ids array<long>, doc_tokens array<long>, "
                "packed binary")

# The characters that Unicode calls white space.
_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                           0x205F, 0x3000)))
_UNUSUAL = re.compile(f"[\0{_SPACE.replace(' ', '').replace(chr(10), '')}]")
_LONG_GAP = re.compile(rf"[{_SPACE}]{{3}}|[{_SPACE}]{{2}}\Z|\0")
_GAP_AND_WORD = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another in ``bits`` bits each (at most 25), lowest bit first.

    Eight ids fill ``bits`` whole bytes, so the ids at each place among eight are shifted and stored together.
    """
    rows = -(-len(ids) // 8)
    padded = np.zeros(rows * 8, np.uint32)
    padded[: len(ids)] = ids
    out = np.zeros((rows, bits + 4), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        out[:, byte:byte + 4] |= (padded[place::8] << np.uint32(shift)).astype("<u4").view(np.uint8).reshape(-1, 4)
    return out[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids from ``start`` up to ``stop``, read without touching the rest."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    first = int(at[0] >> 3) if len(at) else 0
    data = np.frombuffer(packed[first: -(-stop * bits // 8)] + b"\0\0\0\0", np.uint8)
    words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    return (words[(at >> 3) - first] >> (at & 7).astype(np.uint32)) & np.uint32((1 << bits) - 1)


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as themselves, the others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, keeping the ids of pieces it has met.

    Such a tokenizer never joins characters across the start of white space that follows a word, so texts are
    cut there and each distinct piece is encoded once. A piece that is one word, perhaps with a full stop or comma
    behind it, needs no search for token borders and goes to the tokenizer's model directly.
    """

    def __init__(self, definition: str, end_id: int | None):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = b"" if end_id is None else array("I", [end_id]).tobytes()
        self.memo = Memo(self._ids, limit=2_000_000)
        splitting = json.loads(definition)
        self.special = [token["content"] for token in splitting["added_tokens"]]
        self.plain = (splitting["normalizer"] is None and splitting["model"]["type"] == "BPE"
                      and splitting["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                                                         "use_regex": True})
        self.letters = _byte_letters()

    def _ids(self, piece: str) -> bytes:
        core = piece.rstrip(".,")
        if self.plain and core[core[:1] == " ":].isalpha() and len(piece) - len(core) <= 1:
            written = core.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()
            return ids + self.memo[piece[len(core):]] if len(core) < len(piece) else ids
        if self.plain and piece[:1] == "\n" and piece[1:2].isalpha():
            return self.memo["\n"] + self.memo[piece[1:]]
        return array("I", self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()

    @staticmethod
    def pieces(text: str) -> list[str]:
        marked = text.replace(" ", "\0 ").replace("\n", "\0\n")
        if ("\0 \0" in marked or "\0\n\0" in marked or _UNUSUAL.search(text)) and _LONG_GAP.search(text):
            return _GAP_AND_WORD.findall(text)
        return marked.split("\0")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text (null: empty) and the end id."""
        if not isinstance(text, str):
            ids = b""
        elif any(token in text for token in self.special):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            ids = b"".join(map(self.memo.__getitem__, self.pieces(text)))
        return np.frombuffer(ids + self.end, "<u4")


@lru_cache(maxsize=1)
def text_encoder(definition: str, end_id: int | None) -> TextEncoder:
    """The encoder of this Python process, so that the tasks it runs share what it has met."""
    return TextEncoder(definition, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 2,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``doc_id`` and ``text`` of all rows and write them in ascending doc_id order, null first.

    Rows with the same doc_id follow each other by a hash of their text. The tokenizer definition is read here and
    sent along with the job; a block closes once it has ``block_tokens``, so only one long document makes it larger.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition.value, end_id)
        bits = bits_for(encoder.tokenizer.get_vocab_size())
        run, start, ids, texts = None, 0, [], []

        def block() -> pd.DataFrame:
            nonlocal start
            row = (*run, start, bits, list(ids), list(map(len, texts)), pack(np.concatenate(texts), bits))
            start += sum(map(len, texts))
            ids.clear()
            texts.clear()
            return pd.DataFrame([row], columns=["run_id", "run_tie", "block_start", "bits", "doc_ids", "doc_tokens", "packed"])

        held = 0
        for batch in batches:
            for doc_id, tie, text in zip(batch["doc_id"].astype("Int64"), batch["tie"], batch["text"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                run = run or (doc_id, tie)
                ids.append(doc_id)
                texts.append(encoder.encode(text))
                held += len(texts[-1])
                if held >= block_tokens:
                    yield block()
                    held = 0
        if ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
    ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").mapInPandas(
        blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (tokens of all documents before it) and ``tokens``."""
    return _documents(spark, path, "tokens array<int>", lambda ids: ids.astype(np.int32))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit little-endian) per document."""
    return _documents(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _documents(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name = column.split()[0]

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.doc_tokens)
                ids = unpack(row.packed, row.bits, 0, int(ends[-1]))
                parts = np.split(ids, ends[:-1])
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64") if None not in row.doc_ids else
                                    pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                                    "start": row.first + row.block_start + ends - row.doc_tokens,
                                    "n_tokens": row.doc_tokens, name: [value(part) for part in parts]})

    table = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = table.groupBy("run_id", "run_tie").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    order = Window.orderBy("run_id", "run_tie").rowsBetween(Window.unboundedPreceding, 0)
    runs = sizes.select(F.col("run_id").alias("_run"), F.col("run_tie").alias("_tie"),
                        (F.sum("n").over(order) - F.col("n")).alias("first"))
    placed = table.join(F.broadcast(runs), F.col("run_id").eqNullSafe(F.col("_run"))
                        & F.col("run_tie").eqNullSafe(F.col("_tie")))
    return placed.select("first", "block_start", "bits", "doc_ids", "doc_tokens", "packed").mapInPandas(
        unpacked, f"doc_id long, start long, n_tokens long, {column}")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token table of all documents to the shared folder and report each document from its files."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_path)
    return token_digests(spark, path)
