"""Byte-level BPE of a whole corpus: all merges are replayed at once over its distinct words.

Each task takes the distinct words of a batch of texts and applies the merges in
rank order.  An index from a merge's rank to the places where its pair occurs
finds all of them together; a merge then changes only the index entries of its
neighbours.  Every word is merged once per batch, however often it occurs.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import cached_property
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that the rank files are made for.  Words stand first, as most pieces are words (no other
# alternative before them can start where they do), and white space is spelled out as Unicode defines it.
PATTERN = (r" ?\p{L}++| ?\p{N}++|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]++"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_split = regex.compile(PATTERN).findall
_NONE = np.iinfo(np.int32).max
# Bytes of text up to which texts are digested together.
_BLOCK = 1 << 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """A vocabulary and the replay of its merges; built once in each worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def _byte_pairs(self) -> np.ndarray:
        """Token that each pair of single bytes makes, or ``_NONE``."""
        return np.array([self.ranks.get(bytes(divmod(pair, 256)), _NONE) for pair in range(1 << 16)], np.int32)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of tokens that make a token, and that token."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        return keys[order], np.fromiter(found.values(), np.int32, len(found))[order]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair makes, or ``_NONE``."""
        keys, made = self._pairs
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[at] == pair, made[at], _NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, one after another, and where each word's ids start (one entry more than words)."""
        whole = [self.ranks.get(w) for w in words]
        parts = [i for i, rank in enumerate(whole) if rank is None]
        ids, starts, strict = self._replay([words[i] for i in parts])
        counts = np.ones(len(words), np.int64)
        counts[parts] = np.diff(starts)
        redone = {parts[i]: self.encode_word(words[parts[i]]) for i in strict}
        for i, own in redone.items():
            counts[i] = len(own)
        offsets = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(offsets[-1], np.int32)
        single = np.array([i for i, rank in enumerate(whole) if rank is not None], np.int64)
        out[offsets[single]] = [rank for rank in whole if rank is not None]
        usual = np.array([k for k, i in enumerate(parts) if i not in redone], np.int64)
        if len(usual):
            target = np.array(parts, np.int64)[usual]
            out[spread(offsets[target], counts[target])] = ids[spread(starts[usual], counts[target])]
        for i, own in redone.items():
            out[offsets[i]:offsets[i + 1]] = own
        return out, offsets

    def _replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Apply every merge to all words; also returns the words to merge strictly one step at a time.

        Those are words in which a merge made a pair of a lower rank than its
        own, which has to come before other merges that were already done.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(words) else 0
        # One place more at the end stands for "no neighbour".
        data = np.frombuffer(b"".join(words), np.uint8)
        token = np.append(self._bytes[data], np.int32(-1)).astype(np.int32)
        right, left = np.arange(1, n + 2), np.arange(-1, n)
        right[ends - 1], left[ends - sizes], right[n], left[n] = n, n, n, n
        made = np.full(n + 1, _NONE, np.int32)
        made[:n - 1] = self._byte_pairs[data[:-1].astype(np.int32) * 256 + data[1:]]
        made[ends - 1] = _NONE
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []
        late: list[np.ndarray] = []
        alive = np.ones(n, bool)

        def index(at: np.ndarray) -> None:
            at = at[made[at] != _NONE]
            at = at[np.argsort(made[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(made[at], prepend=-1))
            for rank, some in zip(made[at[cuts]].tolist(), np.split(at, cuts[1:])):
                if rank not in places:
                    places[rank] = []
                    heappush(waiting, rank)
                places[rank].append(some)

        if n:
            index(np.arange(n))
        while waiting:
            rank = heappop(waiting)
            found = places.pop(rank)
            at = np.sort(np.concatenate(found))
            at = at[(made[at] == rank) & np.append(True, at[1:] != at[:-1])]
            if not len(at):
                continue
            # In a run of pairs that overlap, every second one is merged, from the left.
            starts = np.append(True, right[at[:-1]] != at[1:])
            if not starts.all():
                begin = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - begin) % 2 == 0]
            gone = right[at]
            after = right[gone]
            token[at], right[at], left[after] = rank, after, at
            made[gone], alive[gone] = _NONE, False
            left[n] = n
            before = left[at]
            touched = np.concatenate((at, before[before != n]))
            made[touched] = self._merged(token[touched], token[right[touched]])
            late.append(touched[made[touched] <= rank])
            index(touched)
        def word(at: np.ndarray) -> np.ndarray:
            return np.searchsorted(ends, at, side="right")

        counts = np.bincount(word(np.flatnonzero(alive)), minlength=len(words))
        strict = np.unique(word(np.concatenate(late))).tolist() if late else []
        return token[:n][alive], np.concatenate(([0], np.cumsum(counts))).astype(np.int64), strict

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, always merging the pair of lowest rank, the first of equal ones."""
        parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
        right, left = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]

        def rank(at: int) -> int | None:
            ends = at < 0 or parts[at] is None or right[at] < 0
            return None if ends else self.ranks.get(parts[at] + parts[right[at]])

        waiting = [(r, i) for i in range(len(word)) if (r := rank(i)) is not None]
        heapify(waiting)
        while waiting:
            r, at = heappop(waiting)
            if rank(at) != r:
                continue
            gone = right[at]
            parts[at], parts[gone], right[at] = parts[at] + parts[gone], None, right[gone]
            if right[at] >= 0:
                left[right[at]] = at
            for i in (left[at], at):
                if (new := rank(i)) is not None:
                    heappush(waiting, (new, i))
        return [self.ranks[p] for p in parts if p is not None]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids of whole texts; a null text has none.  Many large texts are encoded in several goes."""
        if len(texts) > 1 and texts.nbytes > _BLOCK:
            half = len(texts) // 2
            return pa.concat_arrays([self.encode(texts[:half]), self.encode(texts[half:])])
        found, words = number_words(texts.fill_null(""))
        words = [w.encode() for w in words]
        ids, starts = self.encode_words(words)
        del words
        counts = np.diff(starts)
        own = [ids[spread(starts[f], counts[f])] for f in found]
        ends = np.concatenate(([0], np.cumsum([len(x) for x in own], dtype=np.int64)))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([ids[:0], *own])))

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _decimals(self) -> dict[int, bytes]:
        return {rank: b"%d" % rank for rank in self.ranks.values()}

    def digests(self, texts: pa.Array) -> pa.StructArray:
        """For each text its number of tokens, SHA-256 of the ids as decimals with commas, and of what they decode to."""
        if len(texts) > 1 and texts.nbytes > _BLOCK:
            half = len(texts) // 2
            return pa.concat_arrays([self.digests(texts[:half]), self.digests(texts[half:])])
        ids = self.encode(texts)
        written = [sha256(b",".join(map(self._decimals.__getitem__, ids.values[a:b].to_numpy().tolist()))).hexdigest()
                   for a, b in pairwise(ids.offsets.to_pylist())]
        decoded = [sha256(self.decode(ids.slice(i, 1))[0].as_buffer()).hexdigest() for i in range(len(ids))]
        return pa.StructArray.from_arrays([ids.value_lengths().cast(pa.int64()), pa.array(written, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids."""
        offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        return pa.array([b"".join(map(self._tokens.__getitem__, values[a:b].tolist()))
                         for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())


def number_words(texts: pa.Array) -> tuple[list[np.ndarray], list[str]]:
    """Numbers of each text's words (matches of ``PATTERN``) and the distinct words they stand for.

    No word reaches across a space that has other characters on both sides, so
    a text is first cut at its spaces, and only distinct chunks meet the
    pattern.  Texts with any other white space beside a space are matched whole.
    """
    words: dict[str, int] = defaultdict(count().__next__)

    def numbered(pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(words.__getitem__, pieces), np.int32, len(pieces))

    parts = pc.split_pattern(texts, " ")
    codes = parts.flatten().dictionary_encode()
    chunks, codes, offsets = codes.dictionary.to_pylist(), codes.indices.to_numpy(), parts.offsets.to_numpy()
    plain = np.fromiter((c.strip() == c != "" for c in chunks), bool, len(chunks))
    own = [[" " + c] if c.isalpha() else _split(" " + c) for c in chunks]
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(own)), np.int32, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    del own
    found = []
    for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        first, c = chunks[codes[begin]], codes[begin + 1:end]
        if plain[c].all() and first.strip() == first:
            found.append(np.concatenate((numbered(_split(first)), numbers[spread(starts[c], sizes[c])])))
        else:
            found.append(numbered(_split(texts[i].as_py())))
    return found, list(words)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of each stretch, one stretch after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class Tokenizer:
    """Columns of token ids and of the bytes they stand for.

    The vocabulary has a fixed size and is sent to each executor once.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self.merges = spark.sparkContext.broadcast(Merges(read_ranks(rank_file)))

    def encode(self, text: Column) -> Column:
        """Token ids of a text column; null and empty texts have none."""
        merges = self.merges

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return merges.value.encode(texts)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes (UTF-8 of the text, if the ids are whole) of a column of token ids."""
        merges = self.merges

        @F.arrow_udf("binary")
        def raw(lists: pa.Array) -> pa.Array:
            return merges.value.decode(lists)

        return raw(ids)

    def digests(self, text: Column) -> Column:
        """Struct ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` of a text column.

        Texts are encoded and decoded in one place, so that a corpus can be
        checked without moving its ids.  A null text counts as an empty one.
        """
        merges = self.merges

        @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def of(texts: pa.Array) -> pa.Array:
            return merges.value.digests(texts)

        return of(text)
