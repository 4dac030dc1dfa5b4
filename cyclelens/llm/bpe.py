"""Byte-pair encoding as a streaming transducer, and its decoder.

Reads tokenizer files with lower-casing, white-space-free words and an end-of-word mark.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

CACHED = 25_000  # chunks, and words, that a process remembers
CACHED_CHARS = 64  # the longest of them
TOGETHER_CHARS = 100_000  # length of the texts whose new words are merged side by side
NEVER = 1 << 30


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


LETTERS = byte_letters()
_LETTER_OF = dict(enumerate(LETTERS))


class Merges:
    """A merge list: ranks of the pairs, and how far ahead a merge can depend on what follows."""

    def __init__(self, pairs: Iterable[tuple[str, str]], suffix: str = ""):
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.suffix = suffix
        self.lookahead = self._sufficient_lookahead()

    def _length(self, token: str) -> int:
        return len(token.removesuffix(self.suffix)) if self.suffix and token != self.suffix else len(token)

    def _sufficient_lookahead(self) -> int:
        """Symbols after a token that can still change it.

        The merge (a, b) fails only if an earlier-ranked merge takes the right end of b first, and
        that one can fail in the same way. Ranks fall along such a chain, so one pass in rank order
        finds the longest.
        """
        ends: dict[str, tuple[str, ...]] = {}  # the tokens that form a token's right end while it grows
        reach: dict[str, int] = {}  # by left token: the furthest reach of merges so far
        most = longest = 1
        for a, b in self.ranks:
            right = ends.get(b, (b,))
            far = self._length(b) + max(reach.get(x, 0) for x in right)
            reach[a] = max(reach.get(a, 0), far)
            ends[a + b] = (a + b, *right)
            most, longest = max(most, far), max(longest, self._length(a + b))
        return most + longest

    def apply(self, symbols: list[str]) -> list[str]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        parts = list(symbols)
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NEVER:
            i = ranks.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    @cached_property
    def _numbered(self) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Symbols by number, pairs of numbers in ascending order, their ranks, and what each rank merges into.

        The letters of the 256 bytes come first, then the same letters with the end-of-word mark.
        """
        numbers = {letter: byte for byte, letter in enumerate(LETTERS)}
        numbers |= {letter + self.suffix: 256 + byte for byte, letter in enumerate(LETTERS)} if self.suffix else {}
        for pair in self.ranks:
            for symbol in (*pair, "".join(pair)):
                numbers.setdefault(symbol, len(numbers))
        pairs = np.array([numbers[a] << 32 | numbers[b] for a, b in self.ranks], dtype=np.int64)
        ranks = np.array(list(self.ranks.values()), dtype=np.int64)
        merged = np.zeros(ranks.max(initial=0) + 1, dtype=np.int64)
        merged[ranks] = [numbers[a + b] for a, b in self.ranks]
        order = np.argsort(pairs)
        return list(numbers), pairs[order], ranks[order], merged

    @property
    def symbols(self) -> list[str]:
        """The symbols that the numbers from ``apply_all`` stand for."""
        return self._numbered[0]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        _, pairs, ranks, _ = self._numbered
        if not len(pairs):
            return np.full(left.shape, NEVER)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where((pairs[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], NEVER)

    def apply_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What ``apply`` gives for each of many words: the numbers of all symbols in order, and how many each word has.

        Every step merges one pair in each word that still has one.
        """
        merged = self._numbered[3]
        sizes = np.array([len(word) for word in words])
        width = sizes.max() + 1  # the last column stays empty: it is what lies beyond either end of a word
        symbols = np.full((len(words), width), -1, dtype=np.int64)
        symbols[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(words), dtype=np.uint8)
        if self.suffix:
            symbols[np.arange(len(words)), sizes - 1] += 256
        ranks = np.full(symbols.shape, NEVER, dtype=np.int32)
        ranks[:, :-1] = self._ranks_of(symbols[:, :-1], symbols[:, 1:])
        after = np.tile(np.arange(1, width + 1), (len(words), 1))
        before = after - 2
        word = np.arange(len(words))
        while True:
            at = ranks[word].argmin(axis=1)
            low = ranks[word, at]
            more = low < NEVER
            if not more.any():
                break
            word, at, low = word[more], at[more], low[more]
            right = after[word, at]
            beyond = after[word, right]
            left = before[word, at]
            symbols[word, at] = merged[low]
            symbols[word, right] = -1
            ranks[word, right] = NEVER
            after[word, at] = beyond
            before[word, beyond] = at
            ranks[word, at] = self._ranks_of(symbols[word, at], symbols[word, beyond])
            ranks[word, left] = self._ranks_of(symbols[word, left], symbols[word, at])
        return symbols[symbols >= 0], (symbols >= 0).sum(axis=1)

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word of any length, each as soon as nothing that follows can change it.

        The buffer holds at most three times the lookahead.
        """
        buffer: list[str] = []
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= 3 * self.lookahead:
                done = 0
                for token in self.apply(buffer):
                    if done + self._length(token) > len(buffer) - self.lookahead:
                        break
                    done += self._length(token)
                    yield token
                del buffer[:done]
        yield from self.apply(buffer)


class Tokenizer:
    """Encodes and decodes with a tokenizer file's vocabulary, merges and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab = dict(model["vocab"])
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = Merges(pairs, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(_word_pattern(spec["pre_tokenizer"]))
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self._between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._known: dict[str, str] = {}
        self._known_words: dict[str, str] = {}

    def _tokens(self, word: str) -> Iterable[str]:
        """Tokens of one word: its bytes as letters, the last one with the end-of-word mark, merged."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(_LETTER_OF)
        symbols = [*letters[:-1], letters[-1] + self.suffix]
        if len(symbols) < 3 * self.merges.lookahead:
            return self.merges.apply(symbols)
        return self.merges.stream(symbols)

    @cached_property
    def _id_of_symbol(self) -> list[str]:
        """The id of each numbered symbol of the merge list; empty for those outside the vocabulary."""
        return [str(self.vocab.get(symbol, "")) for symbol in self.merges.symbols]

    def _learn_words(self, words: list[str]) -> None:
        """Remember the ids of short words, merged side by side."""
        symbols, sizes = self.merges.apply_all([word.encode("utf-8", "replace") for word in words])
        ids = list(map(self._id_of_symbol.__getitem__, symbols.tolist()))
        start = 0
        for word, size in zip(words, sizes.tolist()):
            self._known_words[word] = " ".join(filter(None, ids[start : start + size]))
            start += size

    def _words(self, chunk: str) -> list[str]:
        """The words of a stretch of text without white space."""
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")  # lower() would make some a final sigma
        chunk = chunk.lower()
        return [chunk] if chunk.isalpha() else self.words.findall(chunk)

    def _chunk(self, words: list[str]) -> str:
        """The ids of some words, joined by spaces."""
        known = self._known_words.get
        found = [known(word) or " ".join([str(self.vocab[t]) for t in self._tokens(word) if t in self.vocab]) for word in words]
        return found[0] if len(found) == 1 else " ".join(filter(None, found))

    def _learn(self, texts: list[str]) -> None:
        """Remember the short chunks of some texts, and their words, in bounded number."""
        for known in (self._known, self._known_words):
            for oldest in list(islice(known, max(len(known) - CACHED, 0))):
                del known[oldest]
        chunks = set().union(*map(_chunks, texts)).difference(self._known)
        words = {c: self._words(c) for c in chunks if len(c) <= CACHED_CHARS}
        by_size = sorted(set().union(*words.values()).difference(self._known_words), key=len)
        for start in range(0, len(by_size), 1000):
            self._learn_words(by_size[start : start + 1000])
        for chunk, found in words.items():
            self._known[chunk] = self._chunk(found)

    def _ids(self, parts: list[str]) -> str:
        known = self._known.get
        ids: list[str] = []
        for part in parts:
            if part in self.special:
                ids.append(str(self.special[part]))
            else:
                ids += [known(c) or self._chunk(self._words(c)) for c in _chunks(part)]
        return " ".join(filter(None, ids))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[str]:
        """All ids of each text, joined by one space."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            waiting.append(self._between.split(text) if self._between and "<|" in text else [text])
            size += len(text)
            if size >= TOGETHER_CHARS:
                self._learn([part for parts in waiting for part in parts])
                yield from map(self._ids, waiting)
                waiting, size = [], 0
        self._learn([part for parts in waiting for part in parts])
        yield from map(self._ids, waiting)

    @cached_property
    def _token_of(self) -> dict[str, str]:
        return {str(i): token for i, token in self.tokens.items()}

    def spell(self, ids: str) -> str:
        """The tokens of ids, both joined by one space."""
        return " ".join(map(self._token_of.__getitem__, ids.split()))

    def encode(self, text: str | None) -> tuple[str, str]:
        """All ids of a text and all its tokens, each joined by one space."""
        ids = next(self.encode_all([text]))
        return ids, self.spell(ids)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text piece by piece, as the ids come in.

        Bytes wait until they complete a character; the state is at most three bytes. Each end of a
        word gives one space, since the encoding drops white space. Bytes that cannot
        be text become the replacement character.
        """
        decoder = _utf8_decoder()
        waiting = False
        whole = self._whole
        for i in ids:
            text = whole[i]
            if text is not None and not waiting:
                yield text
                continue
            token = self.tokens[i]
            if token in self.special:
                yield decoder.decode(b"", final=True) + token + " "
                decoder.reset()
                waiting = False
                continue
            data, ends = self._bytes(token)
            yield decoder.decode(data, final=ends) + (" " if ends else "")
            waiting = not ends and bool(decoder.getstate()[0])
        yield decoder.decode(b"", final=True)

    def _bytes(self, token: str) -> tuple[bytes, bool]:
        """The bytes that a token stands for, and whether it ends a word."""
        ends = bool(self.suffix) and token.endswith(self.suffix)
        return bytes(map(_byte_of().__getitem__, token.removesuffix(self.suffix) if ends else token)), ends

    @cached_property
    def _whole(self) -> dict[int, str | None]:
        """The text of every token whose bytes are complete characters; None for the others."""
        found: dict[int, str | None] = {}
        for i, token in self.tokens.items():
            data, ends = (token.encode(), True) if token in self.special else self._bytes(token)
            try:
                found[i] = data.decode() + (" " if ends else "")
            except UnicodeDecodeError:
                found[i] = None
        return found


def _utf8_decoder() -> codecs.IncrementalDecoder:
    return codecs.getincrementaldecoder("utf-8")("replace")


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    return {letter: byte for byte, letter in enumerate(LETTERS)}


def _word_pattern(rule: dict) -> str:
    """The pattern that finds words in a text, from a tokenizer file's splitting rules."""
    for step in rule.get("pretokenizers", [rule]):
        if step["type"] == "Split":
            return step["pattern"]["Regex"]
    return r"\S+"


_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


def _chunks(text: str) -> list[str]:
    """Stretches between white space; four control characters that str.split() takes for it are not."""
    return [c for c in _SPACE.split(text) if c] if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """One tokenizer per process and file."""
    return Tokenizer(path)


def encode_text(text: Column, path: str) -> Column:
    """Struct (ids, text): the ids of the whole text, and the text that they decode to.

    ``path`` is a tokenizer file that every executor can read. A null text is taken as empty and
    has no ids.
    """

    @F.pandas_udf("ids array<int>, text string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        for texts in batches:
            ids, decoded = [], []
            for found in tokenizer.encode_all(texts):
                own = np.array(found.split(), dtype=np.int32)
                ids.append(own)
                decoded.append("".join(tokenizer.decode(own.tolist())).rstrip(" "))
            yield pd.DataFrame({"ids": ids, "text": decoded})

    return encode(text)


def encoding_digests(text: Column, path: str) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256): a record of an encoding, to compare corpora by.

    The digests cover the decimal ids and the tokens, each joined by one space, as tokenizers
    without a decoder of their own write them. Only these leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "replace")).hexdigest()
        for texts in batches:
            rows = [(len(ids.split()), sha(ids), sha(tokenizer.spell(ids))) for ids in tokenizer.encode_all(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
