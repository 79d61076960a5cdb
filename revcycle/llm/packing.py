"""Packing tokenized documents into training sequences of fixed capacity.

Documents are tokenized and cut into pieces of at most the capacity. The pieces
are dealt at random to partitions of bounded size, and each partition is packed
by best-fit decreasing. Dual feasible functions give a lower bound on the number
of sequences that any packing of a partition needs. A partition that meets its
bound is certified and final; the partitions with a gap exchange their pieces
among each other and are packed again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from random import SystemRandom

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields, written
from revcycle.llm.words import release_memory, slices

CAPACITY = 4096
END_ID = 1
PIECES_PER_PARTITION = 50_000
MAX_EXCHANGES = 4
CACHED_WORDS = 200_000


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For vocabularies that drop white space and never join characters across it,
    the ids of a text are those of its space-separated parts in order. The first
    ``cached_words`` distinct parts are remembered; frequent ones are soon among them.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = cached_words
        self.ids = {"": b""}  # as bytes, which take a third of the memory of numbers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(split)) - self.ids.keys())
        for part, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.ids[part] = array("I", encoding.ids).tobytes()
        encoded = [np.frombuffer(b"".join(map(self.ids.__getitem__, parts)), np.uint32) for parts in split]
        for part in new[max(0, len(new) + self.cached_words - len(self.ids)):]:
            del self.ids[part]
        del split, new
        release_memory()
        return encoded


@lru_cache(1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its words from task to task.

    It works on one thread, as a task has one core; each further thread would also hold memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def tokenize(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
             capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True, keep_words: bool = True) -> DataFrame:
    """Pieces of every document: id, ``piece``, ``start``, ``length``, ``ids_crc32``, a random unique
    ``piece_id`` and, if asked for, ``ids``.

    A null or empty text is its end id alone. Only documents longer than
    ``capacity`` are cut; their last piece may be shorter. Repeated rows give
    repeated pieces. Without ``keep_words`` each task drops its tokenizer and the words it
    remembers when it ends, which leaves their memory to the jobs that follow.
    """
    chosen = documents.select(F.col(doc_id), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    schema = with_fields(chosen.select(doc_id), "piece int, start long, length long, ids_crc32 long, piece_id long"
                         + ", ids array<int>" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, random = worker_tokenizer(tokenizer_path), SystemRandom()
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                texts = [np.append(ids, np.uint32(end_id)).astype("<u4") for ids in tokenizer.encode(part.column(1).to_pylist())]
                rows = [(row, piece, start, len(ids[start:start + capacity]), zlib.crc32(ids[start:start + capacity]),
                         random.getrandbits(63))
                        for row, ids in enumerate(texts) for piece, start in enumerate(range(0, len(ids), capacity))]
                row, piece, *numbers = zip(*rows)
                columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, numbers)]
                if keep_ids:
                    ends = pa.array(np.append(0, np.cumsum(numbers[1])).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(texts).view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        if not keep_words:
            del tokenizer
            worker_tokenizer.cache_clear()
            release_memory()

    return chosen.mapInArrow(cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by two families of dual feasible functions.

    Such a function maps lengths so that whatever fits together still does;
    the mapped total over the capacity is then a bound for the lengths themselves.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    pieces, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * size))
    # lengths over capacity - e count as the whole capacity, those under e as nothing
    e = np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - e + 1]
    best = int(np.max(-(-(large * capacity + total[capacity - e + 1] - total[e]) // capacity)))
    # lengths are rounded to multiples of capacity / k, exact multiples staying as they are
    for k in range(1, 33):
        scaled = size * (k + 1)
        mapped = np.where(scaled % capacity == 0, scaled * k, scaled // capacity * capacity * (k + 1))
        best = max(best, -(-int(np.sum(mapped * counts)) // (capacity * k * (k + 1))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each into the fullest sequence that has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has exactly r places left
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[at], offset[at] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset


def _pack_partitions(pieces: DataFrame, partitions: int, capacity: int, attempt: int) -> DataFrame:
    """Deal pieces at random to partitions and pack each; adds its sequence count and lower bound."""
    dealt = pieces.withColumn("_partition", F.floor(F.rand(attempt) * partitions).cast("int"))
    schema = with_fields(dealt, "_sequence long, offset long, _used long, _bound long")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        return group.assign(_sequence=sequence, offset=offset, _used=sequence.max() + 1,
                            _bound=lower_bound(lengths, capacity))

    return written(dealt.groupBy("_partition").applyInPandas(pack, schema), "packed-pieces")


def _sequences_used(packed: DataFrame) -> int:
    """Sequences over all partitions, from one row per partition."""
    return packed.groupBy("_partition").agg(F.first("_used").alias("n")).agg(F.sum("n")).first()[0] or 0


def pack(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_partition: int = PIECES_PER_PARTITION,
         max_exchanges: int = MAX_EXCHANGES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (``length`` from 1 to ``capacity``).

    Offsets leave no gaps within a sequence. Partitions hold about
    ``pieces_per_partition`` pieces at any corpus size, so no task grows with it.
    ``pieces`` must be stored rows (see ``written``) with a unique ``piece_id``. Only ids and lengths
    are dealt out and packed; the other columns join the result at the end.
    """
    whole, columns = pieces.drop("sequence_id", "offset"), ["piece_id", "length"]
    pieces = whole.select(*columns)
    partitions = -(-max(1, pieces.count()) // pieces_per_partition)
    packed = _pack_partitions(pieces, partitions, capacity, 0)
    final = []
    for attempt in range(max_exchanges + 1):
        gap = packed.where("_used > _bound")
        open_partitions = gap.select("_partition").distinct().count()
        if attempt == max_exchanges or open_partitions < 2:
            break
        again = _pack_partitions(gap.select(*columns), open_partitions, capacity, attempt + 1)
        if _sequences_used(again) >= _sequences_used(gap):
            break
        final.append((attempt, packed.where("_used <= _bound")))
        packed = again
    final.append((len(final), packed))
    numbered = [part.select("piece_id", (F.lit(attempt).cast("long") * 2**58 + F.col("_partition").cast("long") * 2**26
                                       + F.col("_sequence")).alias("sequence_id"), "offset")
                for attempt, part in final]
    return whole.join(reduce(DataFrame.unionByName, numbered), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 4096 tokens."""
    pieces = tokenize(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer(), keep_ids=False)
    return pack(written(pieces, "token-pieces"))


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
