"""Count the tokens of a word with a transducer compiled from a tokenizer's merge rules.

Byte-pair encoding has two properties that make it a finite-state job.  A word's
tokens, cut off behind any of them, are the tokens of that part of the word.  And a
row of tokens is an encoding exactly when each two neighbours are.  So the last token
of every prefix follows from the last tokens of shorter ones.  A state holds what
later bytes can still depend on: each place where a token may have begun that is not
complete yet, with the token before it and the number of tokens up to there.

A transition carries the change of the token count by its byte.  That can be
negative: the tokens of a prefix may merge once the next byte is known.  The counts
along a word's path add up to its number of tokens.  States are compiled when a text
first leads to them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

NEVER = 1 << 62
MOST_STATES = 200_000


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, letters from U+0100 on for the other bytes in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class State(dict):
    """Transitions by byte: (next state, change of the token count), compiled at their first use."""

    __slots__ = ("open", "compile")

    def __init__(self, open: tuple[tuple[bytes, bytes, int], ...], compile: Callable[[State, int], tuple[State, int]]):
        self.open, self.compile = open, compile

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = step = self.compile(self, byte)
        return step


class MergeTransducer:
    """The transducer of one tokenizer.  It starts anew when it holds ``most_states``."""

    def __init__(self, definition: str, most_states: int = MOST_STATES):
        tokenizer = json.loads(definition)
        model, added = tokenizer["model"], tokenizer["added_tokens"]
        splits = tokenizer["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and not model.get("ignore_merges") and not tokenizer["normalizer"]
                 and splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]
                 and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
        if not plain:
            raise ValueError("token counts need a byte-level BPE tokenizer without a normalizer")
        self.special = [t["content"].encode() for t in added]
        to_byte = letter_bytes()
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(to_byte[c] for c in s) for s in (pair.split(" ") if isinstance(pair, str) else pair))
            made_before = all(len(s) == 1 or s in self.parts for s in (left, right))
            if not made_before or left + right in self.parts:
                raise ValueError("each token needs one merge rule, behind those of its parts")
            self.rank[left, right], self.parts[left + right] = rank, (left, right)
        self.beginnings = {token[:i] for token in self.parts for i in range(1, len(token))}
        self.tokens: dict[bytes, bool] = {bytes([b]): True for b in range(256)}
        self.most_states = most_states
        self._start_anew()

    def _start_anew(self) -> None:
        self.start = State(((b"", b"", 0),), self._transition)
        self.states = {self.start.open: self.start}

    def _made_at(self, token: bytes) -> int:
        return self.rank[self.parts[token]] if len(token) > 1 else -1

    def first_merge_across(self, left: bytes, right: bytes) -> int:
        """The rank of the first merge over the border of two neighbouring tokens; NEVER if they stay apart.

        Merges apply by rank.  So each piece at the border is there from its own
        merge until that of the next larger piece.  Of equal merges the left one comes first.
        """
        lefts, rights = [left], [right]
        while len(lefts[-1]) > 1:
            lefts.append(self.parts[lefts[-1]][1])
        while len(rights[-1]) > 1:
            rights.append(self.parts[rights[-1]][0])
        a, b = lefts.pop(), rights.pop()
        while True:
            a_ends = self._made_at(lefts[-1]) if lefts else NEVER
            b_ends = self._made_at(rights[-1]) if rights else NEVER
            rank = self.rank.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends:
                return rank
            if a_ends == b_ends == NEVER:
                return NEVER
            if a_ends <= b_ends:
                a = lefts.pop()
            else:
                b = rights.pop()

    def is_token(self, piece: bytes) -> bool:
        """Whether the piece alone is encoded as one token."""
        known = self.tokens.get(piece)
        if known is None:
            parts = self.parts.get(piece)
            known = parts is not None and all(map(self.is_token, parts)) and self.first_merge_across(*parts) == self.rank[parts]
            if parts:
                self.tokens[piece] = known
        return known

    def _transition(self, state: State, byte: int) -> tuple[State, int]:
        """Where ``byte`` leads from ``state``, and the change of the token count."""
        longer = [(piece + bytes([byte]), before, count) for piece, before, count in state.open]
        last, change = next((piece, count + 1) for piece, before, count in longer
                            if self.is_token(piece) and (not before or self.first_merge_across(before, piece) == NEVER))
        open = (*((piece, before, count - change) for piece, before, count in longer if piece in self.beginnings), (b"", last, 0))
        if open not in self.states:
            self.states[open] = State(open, self._transition)
        return self.states[open], change

    def count(self, word: bytes) -> int:
        """The number of tokens of a word."""
        if len(self.states) > self.most_states:
            self._start_anew()
        state, total = self.start, 0
        for byte in word:
            state, change = state[byte]
            total += change
        return total


@lru_cache(maxsize=2)
def merge_transducer(definition: str) -> MergeTransducer:
    """This worker's transducer for a tokenizer."""
    return MergeTransducer(definition)
