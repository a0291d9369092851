"""Byte pair encoding by a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the sequences that byte pair encoding
produces.  It starts with one state that every byte leads back to.  Each merge (u, v)
of the vocabulary, in order, adds a gadget: after u the arc v is cut, and the merged token
gets an arc wherever u had one, leading where v led.  So the state after a token is that
of its right part when the token was made, with the token's own cuts added since.

Cuts are filed by token and arc.  Whether a state has an arc then takes a few lookups, and
the automaton needs no more room than the merges.  A word is encoded by following arcs whose
labels spell it; decoding emits the labels.
"""

from __future__ import annotations

import json

import regex

from marketlens.llm.tokenizer_files import byte_characters

#: Splits a text into words with their leading space, numbers, signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: What an encoder remembers of words and arcs before it starts afresh.
REMEMBERED_WORDS = 400_000
REMEMBERED_ARCS = 1_000_000
_NEVER = 1 << 62
_SHIFT = 32


class BpeAutomaton:
    """Encoder and decoder compiled from a byte-level tokenizer definition."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        model, values = settings["model"], byte_characters()
        vocabulary = model["vocab"]
        self.labels = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in settings["added_tokens"])]))
        for token, number in vocabulary.items():
            self.labels[number] = bytes(values[c] for c in token)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        for content, number in self.special.items():
            self.labels[number] = content.encode()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cuts: dict[int, int] = {}
        for order, (u, v) in enumerate(model["merges"]):
            self._add_gadget(order, vocabulary[u], vocabulary[v], vocabulary[u + v])
        reachable = [n for n in vocabulary.values() if n in self.parts or len(self.labels[n]) == 1]
        self.numbers = {self.labels[n]: n for n in reachable}
        self.longest = max(map(len, self.numbers))
        self._words: dict[str, bytes] = {}
        self._arcs: dict[int, bool] = {}

    def _add_gadget(self, order: int, u: int, v: int, merged: int) -> None:
        self.cuts[u << _SHIFT | v] = order
        self.made.setdefault(merged, order)
        self.parts.setdefault(merged, (u, v))

    def has_arc(self, last: int, token: int) -> bool:
        """Whether the state after the token ``last`` has an arc for ``token``; answers are remembered."""
        key = last << _SHIFT | token
        known = self._arcs.get(key)
        if known is None:
            if len(self._arcs) >= REMEMBERED_ARCS:
                self._arcs.clear()
            known = self._arcs[key] = self._find_arc(last, token)
        return known

    def _find_arc(self, last: int, token: int) -> bool:
        cuts, made, parts = self.cuts, self.made, self.parts
        before = _NEVER
        while True:
            part, until = token, before
            while True:
                cut = cuts.get(last << _SHIFT | part, _NEVER)
                if cut < before and cut <= until:
                    return False
                if part not in parts:
                    break
                until = made[part]
                part = parts[part][0]
            if last not in parts:
                return True
            before = made[last]
            last = parts[last][1]

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word: the only way through the automaton that spells it.

        Tries the longest token first and steps back from positions that lead nowhere.  A position
        is reached by one accepted sequence only, so it is left for good once it fails.
        """
        tokens: list[int] = []
        at, failed = 0, set()
        length = min(self.longest, len(word))
        while at < len(word):
            while length:
                token = self.numbers.get(word[at:at + length])
                if token is not None and at + length not in failed \
                        and (not tokens or self.has_arc(tokens[-1], token)):
                    break
                length -= 1
            if length:
                tokens.append(token)
                at += length
                length = min(self.longest, len(word) - at)
            else:
                failed.add(at)
                length = len(self.labels[tokens.pop()])
                at -= length
                length -= 1
        return tokens

    def encode(self, text: str) -> bytes:
        """Tokens of a text as little-endian unsigned 32-bit integers; special strings are tokens of their own."""
        if self._special is None or not self._special.search(text):
            return self._encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self._encode_plain(part) for part in self._special.split(text))

    def _encode_plain(self, text: str) -> bytes:
        known, out = self._words, []
        for word in WORDS.findall(text):
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                tokens = known[word] = b"".join(t.to_bytes(4, "little") for t in self.encode_word(word.encode()))
            out.append(tokens)
        return b"".join(out)

    def decode(self, tokens: list[int]) -> str:
        """The text that the arcs' labels spell; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, tokens)).decode("utf-8", "replace")
