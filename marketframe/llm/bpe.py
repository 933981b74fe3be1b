"""Byte-pair encoding with forced boundaries, and decoding.

A merge always makes a vocabulary token. So two neighbouring symbols that are next to each
other in no token can never end up in one, and a word can be cut between them before any
merging. The fragments are encoded on their own, many at a time, and put together again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_MEMO = 100_000
_NEVER = (1 << 63) - 1  # above every key
_LONGEST = 64  # letters of a fragment that is merged together with others
_BYTES_AT_ONCE = 1 << 20


class Encoder(dict):
    """Maps runs of text without white space (UTF-8) to their token ids, as packed 32-bit numbers.

    ``definition`` is the JSON text of a BPE tokenizer whose normaliser handles words parted
    by spaces on their own. Its normaliser and splitter find the words of a run; the merging
    is done here. Special tokens written out in a text become their ids, as the
    ``tokenizers`` library does it. ``learn`` adds runs.
    """

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocabulary, end = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

        bare = {token.removesuffix(end) for token in vocabulary}
        self.inside = np.array(sorted({ord(a) << 32 | ord(b) for token in bare for a, b in zip(token, token[1:])}) + [_NEVER])
        letters = {c for token in bare for c in token}
        # Ids of letters within a word, and at its end; the last column stands for unknown ones.
        self.letters = np.full((2, max(map(ord, letters)) + 2), -1, np.int64)
        for c in letters:
            self.letters[:, ord(c)] = vocabulary.get(c, -1), vocabulary.get(c + end, -1)

        pairs = [(vocabulary[a], vocabulary[b]) for a, b in rules["model"]["merges"]]
        self.ranks, self.none = {pair: i for i, pair in enumerate(pairs)}, len(pairs)
        self.made = np.array([vocabulary[a + b] for a, b in rules["model"]["merges"]] or [0])
        ordered = sorted(self.ranks)
        self.pairs = np.array([a << 32 | b for a, b in ordered] + [_NEVER])
        self.pair_ranks = np.array([self.ranks[pair] for pair in ordered] + [self.none])

    def learn(self, runs: set[bytes]) -> None:
        """Encode the runs that are not known yet. Older ones may be forgotten before."""
        if len(self) > _MEMO:
            self.clear()
        plain, texts = [], []
        for run in runs.difference(self):
            text = run.decode()
            if text.split() == [text] and not self.specials.search(text):
                plain.append(run)
                texts.append(text)
            else:  # white space beyond ASCII, or special tokens
                self[run] = self.encode_mixed(text)
        if not plain:
            return
        text = self.normalise(" ".join(texts))
        found = self.split(text)
        ids, counts = self.encode_words([word for word, _ in found])
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        owner = np.searchsorted(spaces, [start for _, (start, _) in found])
        ends = 4 * np.cumsum(np.bincount(owner, counts, len(plain)).astype(np.int64))
        packed = ids.tobytes()
        self.update(zip(plain, map(packed.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))

    def encode_mixed(self, text: str) -> bytes:
        """Packed ids of any text."""
        at, packed = 0, b""
        for a, b, special in [*((m.start(), m.end(), [self.special[m[0]]]) for m in self.specials.finditer(text)), (len(text), 0, [])]:
            words = self.split(self.normalise(text[at:a])) if at < a else []
            packed += self.encode_words([word for word, _ in words])[0].tobytes() + np.array(special, np.int32).tobytes()
            at = b
        return packed

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        last = np.zeros(len(codes), bool)
        last[ends - 1] = True
        ids = self.letters[last.astype(int), np.minimum(codes, self.letters.shape[1] - 1)]
        # Forced boundaries: word ends, and letters that are neighbours in no token.
        keys = codes[:-1] << 32 | codes[1:]
        forced = last.copy()
        forced[:-1] |= self.inside[np.searchsorted(self.inside, keys)] != keys
        cuts = np.concatenate([[0], np.flatnonzero(forced) + 1])
        merged = self.merge_fragments(ids, cuts[:-1], np.diff(cuts))
        return merged[merged >= 0].astype(np.int32), np.add.reduceat(merged >= 0, np.concatenate([[0], ends[:-1]]), dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; ``none`` where a pair is never merged."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], self.none)

    def merge_fragments(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``ids`` with each fragment's tokens at its start and -1 in the places left over.

        Each step merges the earliest-ranked, leftmost pair of every fragment of one width.
        That makes them one narrower, and the fragments that had this width join them.
        """
        out = np.full(len(ids), -1, np.int64)
        for start, length in zip(starts[lengths > _LONGEST].tolist(), lengths[lengths > _LONGEST].tolist()):
            tokens = self.merge_long(ids[start:start + length].tolist())
            out[start:start + len(tokens)] = tokens
        widest = int(lengths[lengths <= _LONGEST].max(initial=1))
        own, table, ranks = np.zeros(0, np.int64), np.zeros((0, widest), np.int64), np.zeros((0, widest - 1), np.int64)
        for width in range(widest, 0, -1):
            places = np.arange(width)
            joining = starts[lengths == width]
            added = ids[joining[:, None] + places]
            own, table = np.concatenate([own, joining]), np.vstack([table, added])
            if width == 1:
                out[own] = table[:, 0]
                break
            ranks = np.vstack([ranks, self.rank(added[:, :-1], added[:, 1:])])
            at, best = ranks.argmin(1), ranks.min(1)
            going = best < self.none
            out[own[~going][:, None] + places] = table[~going]
            own, table, ranks, at, best = (x[going] for x in (own, table, ranks, at, best))
            rows = np.arange(len(own))
            table = table[places != at[:, None] + 1].reshape(len(own), width - 1)
            table[rows, at] = self.made[best]
            ranks = ranks[places[:-1] != at[:, None]].reshape(len(own), width - 2)
            for changed, side in ((at > 0, -1), (at < width - 2, 0)):
                row, pair = rows[changed], at[changed] + side
                ranks[row, pair] = self.rank(table[row, pair], table[row, pair + 1])
        return out

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge the earliest-ranked pair wherever it stands, until no pair has a rank."""
        rank, none = self.ranks.get, self.none
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = 0
            with suppress(ValueError):  # no further place
                while True:
                    at = ranks.index(best, at)
                    symbols[at:at + 2] = [int(self.made[best])]
                    del ranks[at]
                    if at:
                        ranks[at - 1] = rank((symbols[at - 1], symbols[at]), none)
                    if at < len(ranks):
                        ranks[at] = rank((symbols[at], symbols[at + 1]), none)
        return symbols


def encode(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` of each whole text, without tokens at the start or end.

    Null and empty texts have none. A column that is already called so is replaced.
    """
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(definition)
        for batch in batches:
            texts = batch.cast(pa.binary()).fill_null(b"")
            group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // _BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            parts = [np.zeros(0, np.int32)]
            for a, b in zip(cuts, cuts[1:]):
                runs = [x.split() for x in texts[a:b].to_pylist()]
                encoder.learn(set(chain.from_iterable(runs)))
                parts += [np.frombuffer(b"".join(map(encoder.__getitem__, own)), np.int32) for own in runs]
            offsets = np.cumsum([len(x) for x in parts])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts)))

    return df.withColumn("token_ids", F.arrow_udf(encoded, "array<int>")(F.col(text)))


def decode(df: DataFrame, definition: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the tokens of ``ids``, special ones included, parted by spaces.

    That is how a tokenizer without a decoder spells its tokens. Null or no ids give an empty
    text. A column that is already called ``decoded`` is replaced.
    """
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = json.loads(definition)
        names = {i: token for token, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
        tokens = pa.array([names.get(i) for i in range(max(names) + 1)])
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            words = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.take(batch.flatten()))
            yield pc.binary_join(words, " ")

    return df.withColumn("decoded", F.arrow_udf(decoded, "string")(F.col(ids)))
