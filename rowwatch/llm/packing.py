"""Packing of tokenised documents into training sequences of one length.

A long document fills whole sequences by itself.  What is left of each document
is spread over as few further sequences as the tokens need by Karmarkar-Karp
multiway differencing, which leaves them nearly equal.  A sequence that comes
out above its capacity hands the surplus to sequences with room; if there were
no room, the number of sequences would rise.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.byte_pairs import REMEMBERED_LENGTH, REMEMBERED_WORDS, byte_letters
from rowwatch.llm.differencing import difference, members
from rowwatch.llm.words import give_back, giving_back

END_ID = 1
BLOCK_TOKENS = 1 << 20  # tokens packed together
ENCODED_BYTES = 8 << 20  # of text encoded at once, as words repeat more in longer stretches
KEPT_WORDS = 100_000  # remembered from one task to the next
_SPELLED = dict(enumerate(byte_letters()))

Piece = tuple[int, int, int]  # document of the block, first token, number of tokens


def fill_sequences(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that together hold every token of every document once."""
    full = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = [(n % capacity, d) for d, n in enumerate(lengths) if n % capacity]
    count = -(-sum(n for n, _ in rests) // capacity)
    slots = difference([[x] for x in sorted(rests, reverse=True)], count)
    made: list[list[Piece]] = []
    surplus: list[Piece] = []
    for _, nested in slots:
        pieces, used = [], 0
        for d in members(nested):
            n = lengths[d] % capacity
            begin, fits = lengths[d] - n, min(n, capacity - used)
            if fits:
                pieces.append((d, begin, fits))
            if fits < n:
                surplus.append((d, begin + fits, n - fits))
            used += fits
        made.append(pieces)
    made += [[] for _ in range(count - len(made))]
    for pieces in made:
        room = capacity - sum(n for _, _, n in pieces)
        while room and surplus:
            d, begin, n = surplus.pop()
            fits = min(n, room)
            pieces.append((d, begin, fits))
            if fits < n:
                surplus.append((d, begin + fits, n - fits))
            room -= fits
    return full + made


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes; ids of words are remembered."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of letters alone, which is one piece to the model; None for any other word."""
        if not word.isascii():
            word = normalize("NFC", word)
            # Only a capital sigma has a small letter that depends on its neighbours.
            word = "".join(c.lower() for c in word) if "\u03a3" in word else word.lower()
        if not word.isalpha():
            return None
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
        return array("I", [x.id for x in self.model.tokenize(spelled)]).tobytes()

    def forget(self, words: int) -> None:
        """Remember no more than so many ``words``: those met first, which are the frequent ones."""
        if len(self.known) > words:
            self.known = dict(islice(self.known.items(), words))

    def _new_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words that are not remembered."""
        found = [self._letters(x) for x in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, ids in zip(others, encoded, strict=True):
            found[i] = array("I", ids.ids).tobytes()
        return found

    def _word_ids(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Ids of each word.  Letters and the marks after them are separate pieces, so they are looked up apart."""
        stems = pc.ascii_rtrim(words, characters=punctuation)
        # The small letter of this capital ends in a combining dot, which is no letter and joins the marks.
        plain = pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring(words, "\u0130"))
        begin = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        cuts = np.empty(2 * len(words) + 1, np.int64)
        cuts[::2] = begin
        cuts[1::2] = pc.if_else(plain, pc.add(begin[:-1], pc.binary_length(stems)), begin[1:]).to_numpy()
        parts = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])
        twice = pa.array(np.repeat(plain.to_numpy(zero_copy_only=False), 2))
        keys = pc.if_else(twice, pc.ascii_lower(parts), parts).dictionary_encode()
        distinct = keys.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._new_ids([distinct[i] for i in new]), strict=True):
            found[i] = ids
            if len(distinct[i]) <= REMEMBERED_LENGTH:
                self.known[distinct[i]] = ids
        ids = _lists(found).take(keys.indices)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::2].copy()), ids.values)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text.  No token spans white space, so a text's ids are its words' ids in order."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget(REMEMBERED_WORDS // 2)
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        ends = 4 * ids.offsets.to_numpy().astype(np.int64)[split.offsets.to_numpy()]
        data = ids.values.to_numpy().tobytes()
        return [data[a:b] for a, b in pairwise(ends.tolist())]


def _lists(parts: Sequence[bytes]) -> pa.ListArray:
    """One list of 32-bit numbers for each of the parts."""
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


_encoders: dict[int, Encoder] = {}


def _pack(definition: str, capacity: int, with_ids: bool):
    def block(ids: list[int], tokens: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in tokens]
        rows = []
        for number, pieces in enumerate(fill_sequences(lengths, capacity)):
            offset = 0
            for d, begin, n in pieces:
                part = tokens[d][4 * begin : 4 * (begin + n)]
                rows.append((ids[d], begin, n, zlib.crc32(part), lengths[d], first + number, offset, part))
                offset += n
        columns = list(zip(*rows, strict=True)) or [()] * 8
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
        if with_ids:
            names.append("ids")
            arrays.append(_lists(columns[7]))
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(definition)
        encoder = _encoders[key]
        end = np.array([END_ID], "<u4").tobytes()

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
            """Ids and tokens of 200 documents at a time; more are encoded at once if they are short."""
            step = 200 * max(1, ENCODED_BYTES * batch.num_rows // (200 * batch.nbytes + 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                numbers = part.column("doc_id").to_pylist()
                new = [x + end for x in encoder.encode(part.column("text"))]
                for i in range(0, len(new), 200):
                    yield numbers[i : i + 200], new[i : i + 200]

        ids: list[int] = []
        tokens: list[bytes] = []
        size, first = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            give_back()
            for number, new in encoded(batch):
                ids += number
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_TOKENS:
                    made = block(ids, tokens, first)
                    yield made
                    first += made.num_rows  # at least as many as sequences
                    ids, tokens, size = [], [], 0
        if ids:
            yield block(ids, tokens, first)
        encoder.forget(KEPT_WORDS)

    return giving_back(run)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every document's token ids, followed by the end id 1, lie in sequences of
    at most ``capacity`` tokens; a piece is a stretch of one document in one
    sequence.  ``with_ids`` adds the piece's token ids.  ``tokenizer`` is the
    text of a ``tokenizers`` JSON file whose tokens never span white space.
    Null and empty texts are the end id alone.  Documents of one input
    partition are packed together, so nothing is shuffled, and a task that runs
    again gives the same sequences.
    """
    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids array<int>" * with_ids
    )
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pack(tokenizer, capacity, with_ids), schema)
