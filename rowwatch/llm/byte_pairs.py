"""Token counts of a byte-pair vocabulary without producing tokens.

A word starts as one symbol per UTF-8 byte.  The adjacent pair of lowest rank
merges first; a heap finds it and a linked list keeps the neighbours.  Every
merge removes one symbol, so a word's count is its bytes minus its merges.
Counts of words are remembered while a worker lives, as most words repeat.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 40

# Unicode white space; str.split() also splits at these four control characters.
_CONTROLS = re.compile("[\x1c-\x1f]")
_RUNS = re.compile("[^\t-\r \x85\xa0  -     　]+")


def unspaced(text: str) -> list[str]:
    """Maximal runs of the text without Unicode white space."""
    return _RUNS.findall(text) if _CONTROLS.search(text) else text.split()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordCounter:
    """Counts the tokens of texts under one ``tokenizers`` file with end-of-word byte pairs."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        letters = byte_letters()
        self.inner = [vocabulary[x] for x in letters]
        self.final = [vocabulary[x + suffix] for x in letters]
        steps = [x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.pieces = regex.compile(steps[0])
        special = [re.escape(x["content"]) for x in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.known: dict[str, int] = {}

    def _merged(self, piece: str) -> int:
        """Symbols left of one piece after all merges."""
        data = piece.encode()
        symbols = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks, heap = self.ranks, []
        for i in range(n - 1):
            if found := ranks.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(heap)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if found := ranks.get((made, symbols[k])):
                    heapq.heappush(heap, (found[0], i, made, symbols[k], found[1]))
            h = before[i]
            if h >= 0 and (found := ranks.get((symbols[h], made))):
                heapq.heappush(heap, (found[0], h, symbols[h], made, found[1]))
        return left

    def _piece(self, piece: str) -> int:
        count = self.known.get(piece)
        if count is None:
            count = self._merged(piece)
            if len(piece) <= REMEMBERED_LENGTH:
                self.known[piece] = count
        return count

    def _word(self, word: str) -> int:
        total = 0
        for i, part in enumerate(self.special.split(word) if self.special else [word]):
            if i % 2:
                total += 1  # a special token's own string
            elif part:
                part = part.lower() if part.isascii() else "".join(c.lower() for c in normalize("NFC", part))
                total += sum(map(self._piece, self.pieces.findall(part)))
        return total

    def count(self, text: str) -> int:
        """Number of tokens of the text."""
        words = unspaced(text)
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:  # the words met first are the frequent ones
            self.known = known = dict(islice(known.items(), REMEMBERED_WORDS // 2))
        total = 0
        for word in words:
            count = known.get(word)
            if count is None:
                count = self._word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    known[word] = count
            total += count
        return total


_counters: dict[int, WordCounter] = {}


def _count(definition: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        if key not in _counters:
            _counters.clear()
            _counters[key] = WordCounter(definition)
        count = _counters[key].count
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(map(count, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file whose model is
    byte-pair encoding over bytes with an end-of-word suffix.  No begin or end
    tokens are counted.  A null text counts as an empty one: 0 tokens.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    counted = rows.mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
