"""Packing token sequences so that they are full and equally costly.

The cost of a document in a sequence grows with its length and, through
attention, with the square of it. Documents are taken from the costliest down;
each goes to the cheapest sequence that still has room. What fits nowhere whole
is cut to fill the sequences with most room. Each task packs the documents it
reads, a bounded group at a time, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.memory import release_memory

SEQUENCE = 4096
END_OF_TEXT = 2
# Tokens packed together; more is never held in memory, but for one longer document.
GROUP_TOKENS = 500_000
# Length at which attention costs as much as everything else in a layer.
BALANCE_LENGTH = 6144
# Words whose ids a task remembers, about 300 bytes each.
REMEMBERED_WORDS = 120_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_LATIN = "a-zA-ZªµºÀ-ÖØ-öø-ɏ"
_PLAIN = re.compile(rf"[!-;=-~{_LATIN}]+")
# Control characters that str.split takes for blanks and the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f\x85]")


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, word by word.

    Tokens never cross white space in a tokenizer that drops it, so each
    distinct word is encoded once and remembered. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _Words(self._word)
        self._plain = None
        spec = json.loads(definition)
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.drops_space = (steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in splits] == ["Split", "ByteLevel"]
                            and splits[0]["invert"] and spec["model"].get("end_of_word_suffix") == "</w>")
        if self.drops_space:
            self._plain = _byte_pairs(spec["model"]["vocab"])
            self._parts = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LATIN}]+|[0-9]|[^\s{_LATIN}0-9]+")

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            ids = self._plain.encode_ordinary(" ".join(self._parts.findall(word.lower())) + " ")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.drops_space and not _SEPARATORS.search(text):
            return b"".join(map(self.words.__getitem__, text.split()))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class _Words(dict):
    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 100:
            self[word] = ids
        return ids


def _byte_pairs(vocabulary: dict[str, int]):
    """The same merges for words that end in a blank instead of a suffix; ranks and ids stay."""
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): rank
             for token, rank in vocabulary.items() if not token.startswith("<|")}
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


def assign(lengths: np.ndarray, capacity: int = SEQUENCE) -> list[tuple[int, int, int, int]]:
    """Place items of at most ``capacity`` tokens as (item, start, length, sequence), in order of placement.

    There are as few sequences as the total allows. All end up full, but for the
    last one, which gets what is left over. Ties go to the earlier item and sequence.
    """
    sequences = -(-int(lengths.sum()) // capacity)
    room = np.full(sequences, capacity)
    room[-1] -= capacity * sequences - int(lengths.sum())
    load = np.zeros(sequences)
    cost = lambda n: n + n * n / BALANCE_LENGTH
    placed = []
    for item in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[item])
        while left:
            fits = np.where(room >= left, load, np.inf)
            target = int(fits.argmin())
            if np.isinf(fits[target]):
                target = int(room.argmax())
            size = min(left, int(room[target]))
            placed.append((int(item), start, size, target))
            room[target] -= size
            load[target] += cost(size)
            start, left = start + size, left - size
    return placed


def powers_of_two(length: int) -> list[int]:
    """Sequence lengths that hold ``length`` tokens without padding, longest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def pack_group(docs: list[tuple[int, bytes]], first_sequence: int, capacity: int = SEQUENCE) -> list[tuple]:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of whole documents.

    Full sequences are cut from long documents first. The one sequence that
    stays unfilled is cut again into sequences of power-of-two length, which need no padding.
    """
    pieces, tails, sequence = [], [], first_sequence
    for doc_id, ids in docs:
        total = len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc_id, start, capacity, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
            sequence += 1
        if whole < total:
            tails.append((doc_id, whole, total, ids))
    lengths = np.array([total - whole for _, whole, total, _ in tails], np.int64)
    members: dict[int, list] = {}
    for item, start, size, target in assign(lengths, capacity) if tails else []:
        members.setdefault(target, []).append((item, start, size))
    for parts in members.values():
        used = sum(size for *_, size in parts)
        ends = iter([capacity] if used == capacity else powers_of_two(used))
        space, offset = next(ends), 0
        for item, start, size in parts:
            doc_id, whole, total, ids = tails[item]
            at, left = whole + start, size
            while left:
                if offset == space:
                    space, offset, sequence = next(ends), 0, sequence + 1
                n = min(left, space - offset)
                pieces.append((doc_id, at, n, ids[4 * at:4 * (at + n)], total, sequence, offset))
                at, left, offset = at + n, left - n, offset + n
        sequence += 1
    return pieces


def pack(docs: DataFrame, tokenizer: str | None = None, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most 4096 tokens.

    ``tokenizer`` is the path of a tokenizer definition, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A document is
    its tokens and an end mark; a null or empty text is the mark alone. Returns
    one row per piece, with its token ids as little-endian 32-bit integers;
    pieces of a sequence follow each other by ``offset``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    names = [part.split()[0] for part in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = Encoder(definition.value)
        sequence = TaskContext.get().partitionId() << 36
        group, tokens = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal group, tokens, sequence
            rows = pack_group(group, sequence)
            sequence = max(r[5] for r in rows) + 1
            group, tokens = [], 0
            for at in range(0, len(rows), 500):
                columns = zip(*rows[at:at + 500])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                group.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= group_tokens:
                    yield from packed()
        if group:
            yield from packed()
        del encoder
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
