"""Pack tokenised documents into training sequences of fixed capacity with next to no padding.

Full sequences are cut off long documents first, and what remains of them is cut into short pieces.  The pieces of a block of
documents are then spread over the fewest windows that can hold them by multiway differencing (Karmarkar-Karp): the two
partial partitions with the largest imbalances are merged so that the fullest windows of one meet the emptiest of the
other, until one partition with near-equal windows is left.  If a window exceeds the capacity, the window count rises and
the pieces are spread anew.  Short pieces make windows so equal that this costs little padding.

Each Spark partition packs its own documents, block by block, so memory is bounded by a block and one document, a lost task
is repeated alone, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ranks of the byte-level vocabulary in the tokenizer folder, with the pattern that splits texts for it.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The vocabulary's special token, which is one id also where a text spells it out.
SPECIAL = {"<|endoftext|>": 50256}
#: The whole tokenizer, for texts that the split pattern above can't take, such as a million blanks in a row.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Id that ends every document.
END = 1
#: Ids of documents whose remainders are packed together, if no single document has more.
BLOCK = 500_000
#: Pieces that remainders are cut into, as parts of the capacity.
PIECES_IN_WINDOW = 16

#: Sum of a window.
SIZE = itemgetter(0)

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encoder of a rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """The positions of ``sizes`` spread over ``windows`` lists with near-equal sums."""
    # A partition is its used windows as (sum, positions), fullest first; the others are empty.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, full = heapq.heappop(heap)
        _, tie, other = heapq.heappop(heap)
        shared = max(0, len(full) + len(other) - windows)
        keep = len(full) - shared
        met = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(full[keep:], other[:shared][::-1])]
        merged = sorted(full[:keep] + met + other[shared:], key=SIZE, reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    return [positions for _, positions in heap[0][2]] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """The positions of ``sizes`` in near-equal windows, each with a sum of at most ``capacity``, which no size may exceed."""
    count = -(-sum(sizes) // capacity)
    spread = differencing(sizes, count)
    while any(sum(sizes[i] for i in window) > capacity for window in spread):
        count += 1
        spread = differencing(sizes, count)
    return spread


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids`` (32-bit
    unsigned little-endian), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in the sequence.

    A null text is packed as an empty one, which is just the end id.  Other columns of ``docs`` are left out.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as f, open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as g:
        ranks, whole = f.read(), g.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = encoder(ranks).encode_to_numpy
        sequence = TaskContext.get().partitionId() << 33
        keys, block, size = [], [], 0

        def encode(text: str) -> np.ndarray:
            try:
                return fast(text, allowed_special="all")
            except ValueError:
                return np.array(Tokenizer.from_str(whole).encode(text, add_special_tokens=False).ids)

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            windows, pieces, short = [], [], max(1, capacity // PIECES_IN_WINDOW)
            for i, ids in enumerate(block):
                tail = len(ids) - len(ids) % capacity
                windows += [[(i, at, capacity)] for at in range(0, tail, capacity)]
                pieces += [(i, at, min(short, len(ids) - at)) for at in range(tail, len(ids), short)]
            windows += [[pieces[j] for j in window] for window in pack([n for _, _, n in pieces], capacity)]
            rows = []
            for window in windows:
                offset = 0
                for i, start, n in window:
                    rows.append((i, start, n, block[i][start : start + n].tobytes(), len(block[i]), sequence, offset))
                    offset += n
                sequence += 1
            i, *columns = zip(*rows)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            ids = pa.array(keys, key_type).take(pa.array(i))
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc_id", *names])

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                block.append(np.append(encode(text.as_py() or ""), END).astype("<u4"))
                size += len(block[-1])
                if size >= BLOCK:
                    yield flush()
                    keys, block, size = [], [], 0
        if block:
            yield flush()

    names = [field.split()[0] for field in PIECES.split(", ")]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
