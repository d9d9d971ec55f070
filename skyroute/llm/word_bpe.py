"""Byte-pair encoding of words by dynamic programming over their prefixes.

For every prefix of a word the last token of its encoding is unique.  It is
found without running any merges: an automaton with suffix links reports all
vocabulary tokens that end at a position, and of these exactly one may follow
the (already known) last token of the prefix before it.  Two tokens may stand
side by side when no merge would ever have crossed the boundary between them.

A vocabulary with word ends holds each string in up to two forms: open (more
of the word follows) and closed (the word ends here, ``</w>``).  The table of
a prefix therefore keeps an open last token, used to extend the word, and a
closed one, which encodes the prefix as a word of its own.

Normalisation, word splitting and special tokens come from the tokenizer file.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_END = "</w>"
CACHED_WORDS = 300_000
CACHED_PAIRS = 1_000_000
LONGEST_CACHED = 64
NEVER = 1 << 60
#: Letters below this are their own composed form, and their classes and lower case never changed.
LATIN_END = "\u0130"


def word_pattern(rule: dict) -> str:
    """The pattern that finds words, out of the tokenizer file's splitting rules."""
    steps = rule.get("pretokenizers", [rule])
    return next(r["pattern"]["Regex"] for r in steps if r["type"] == "Split")


def chunks(text: str) -> Iterator[str]:
    """Pieces of a text between blanks.  No word and no special token spans a blank."""
    return filter(None, text.replace("\n", " ").replace("\t", " ").split(" "))


class Recent(dict):
    """A memory of recent results: when it is full, those not asked for since the last time go."""

    def __init__(self):
        super().__init__()
        self._older: dict[str, bytes] = {}

    def older(self, key: str) -> bytes | None:
        value = self._older.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key: str, value: bytes) -> None:
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self._older = dict(self)
                self.clear()
            self[key] = value


class WordBpe:
    """The vocabulary, its merges and the prefix tables."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._find = regex.compile(word_pattern(spec["pre_tokenizer"])).findall
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._alphabet = {b: spell(chr(b))[0][0] for b in range(128)} | {b: spell(chr(b))[0][0][-1] for b in range(128, 192)}
        self._alphabet |= {b: spell(bytes([b, 128]).decode())[0][0][0] for b in range(0xC2, 0xC6)}
        self._special_split = re.compile("(" + ("|".join(map(re.escape, self.special)) or r"(?!)") + ")").split
        rules = Tokenizer.from_file(path)
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text

        size = len(self.tokens)
        self._parts: list[tuple[int, int] | None] = [None] * size
        self._made = [-1] * size  # rank of the merge that makes the token; single symbols exist from the start
        self._merge: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = vocab[self.tokens[left] + self.tokens[right]]
            self._parts[whole], self._made[whole] = (left, right), rank
            self._merge[left * size + right] = rank
        self._size = size

        forms: dict[str, list[int]] = {}
        for text, i in vocab.items():
            closed = text.endswith(WORD_END)
            forms.setdefault(text.removesuffix(WORD_END) if closed else text, [-1, -1])[closed] = i
        self._automaton = ahocorasick.Automaton()
        for text, (open_id, closed_id) in forms.items():
            self._automaton.add_word(text, (len(text), open_id, closed_id))
        self._automaton.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._chunks = Recent()
        self._words = Recent()

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when they stand side by side.

        Walks back through the merges that built both tokens.  At each moment
        one piece of either touches the boundary; the pair would merge if its
        rank comes before the merges that absorb those pieces.  Of equal
        ranks the leftmost pair merges first.
        """
        key = left * self._size + right
        known = self._pairs.get(key)
        if known is not None:
            return known
        left_until = right_until = NEVER
        fits = True
        while True:
            rank = self._merge.get(left * self._size + right, NEVER)
            if rank < left_until and rank <= right_until and rank != NEVER:
                fits = False
                break
            if self._made[left] < 0 and self._made[right] < 0:
                break
            if self._made[left] >= self._made[right]:
                left_until, left = self._made[left], self._parts[left][1]
            else:
                right_until, right = self._made[right], self._parts[right][0]
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs.clear()
        self._pairs[key] = fits
        return fits

    def _prefixes(self, word: str, close_all: bool) -> tuple[list[int], list[int], list[int]]:
        """For every prefix of ``word``: its open last token, where that token starts, and
        where the last token starts when the prefix is read as a whole word.  The closed
        form of shorter prefixes is worked out only if ``close_all``; the last one's id
        ends the list of open tokens.
        """
        n, size, pairs = len(word), self._size, self._pairs
        last, start, closed_start = [-1] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        final = -1
        for at_end, (length, open_id, closed_id) in self._automaton.iter(word):
            end = at_end + 1
            at = end - length
            before = last[at] * size if at else -1
            if end < n and open_id >= 0 and last[end] < 0:
                fits = before < 0 or pairs.get(before + open_id)
                if fits or fits is None and self._fit(last[at], open_id):
                    last[end], start[end] = open_id, at
            if (end == n or close_all) and closed_id >= 0 and closed_start[end] < 0:
                fits = before < 0 or pairs.get(before + closed_id)
                if fits or fits is None and self._fit(last[at], closed_id):
                    closed_start[end], final = at, closed_id
        last[n] = final
        return last, start, closed_start

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word (in the vocabulary's byte alphabet), by back-pointers."""
        known = self._words.get(word) or self._words.older(word)
        if known is not None:
            return known
        last, start, closed_start = self._prefixes(word, False)
        ids, at = [last[-1]], closed_start[-1]
        while at:
            ids.append(last[at])
            at = start[at]
        ids.reverse()
        packed = array("i", ids).tobytes()
        self._words.keep(word, packed)
        return packed

    def prefix_counts(self, word: str) -> list[int]:
        """Number of tokens of each prefix of ``word``, read as a whole word; the first is the empty prefix."""
        _, start, closed_start = self._prefixes(word, True)
        opened, counts = [0] * (len(word) + 1), [0]
        for end in range(1, len(word) + 1):
            opened[end] = opened[start[end]] + 1
            counts.append(opened[closed_start[end]] + 1)
        return counts

    def words(self, chunk: str) -> list[int | str]:
        """Words of a text in the vocabulary's byte alphabet; special tokens as their ids."""
        out: list[int | str] = []
        for part in self._special_split(chunk):
            if part in self.special:
                out.append(self.special[part])
            elif part and max(part) < LATIN_END and part.isprintable():
                out += [w if w.isascii() else w.encode().decode("latin-1").translate(self._alphabet) for w in self._find(part.lower())]
            elif part:
                out += [w for w, _ in self._split(self._normalize(part))]
        return out

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids, as packed 32-bit integers, of a piece of text that blanks surround."""
        known = self._chunks.get(chunk) or self._chunks.older(chunk)
        if known is not None:
            return known
        packed = b"".join(array("i", [w]).tobytes() if isinstance(w, int) else self.encode_word(w) for w in self.words(chunk))
        self._chunks.keep(chunk, packed)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers.  No word spans a blank."""
        return b"".join(map(self.encode_chunk, chunks(text)))


@lru_cache(maxsize=4)
def load(path: str) -> WordBpe:
    """One vocabulary per Python worker and file."""
    return WordBpe(path)
