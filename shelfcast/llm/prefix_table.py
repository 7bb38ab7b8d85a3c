"""Byte-pair encoding using a table of each prefix's last token instead of a merge queue.

Two tokens are *compatible* if encoding their concatenation yields the same two tokens. A token
sequence is the encoding of its text if and only if all adjacent pairs are compatible (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the pieces that end a prefix
is compatible with the last token of the prefix preceding that piece. An Aho-Corasick automaton
finds the candidates, a single pass fills the table in linear time, and backtracking yields the ids.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

from shelfcast.llm.piece_model import PieceModel
from shelfcast.llm.token_ids import ID_BYTES

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 18


class _MergeStep(NamedTuple):
    """A step in a token's merge history: its first and last symbols, and the next merge's score."""

    first: str
    last: str
    next_score: float


class _State(dict):
    """An automaton state that maps each character to the next state, computed lazily.

    ``text`` is the longest suffix of the input that is a prefix of some piece. ``matches`` lists
    the multi-character pieces that end here, longest first.
    """

    __slots__ = ("_encoder", "matches", "text")

    def __init__(self, encoder: "PrefixTableEncoder", text: str) -> None:
        self._encoder, self.text = encoder, text
        suffixes = (text[start:] for start in range(len(text) - 1))
        self.matches = [
            (piece, len(piece)) for piece in suffixes if encoder.is_token(piece)
        ]

    def __missing__(self, character: str) -> "_State":
        self[character] = state = self._encoder.state_after(self.text + character)
        return state


class PrefixTableEncoder:
    """BPE encoder matching SentencePiece: the highest score merges first, leftmost on ties."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._state = cache(lambda text: _State(self, text))
        self._history = cache(self._merge_history)
        self._packed = cache(self._packed_ids)
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        Table entries for the prefix shared with the previous word are reused, so sorted input
        needs only a few new entries per word.
        """
        is_compatible = self.compatible
        pack_token = self._packed
        prev_word = ""
        states = [self._state("")]
        last_tokens = [""]
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            prev_word, state = word, states[prefix_len]

            for token in word[prefix_len:]:
                state = state[token]
                prefix_len += 1
                # If no longer piece is compatible, the last token must be the character itself.
                for piece, length in state.matches:
                    if length == prefix_len or is_compatible(
                        last_tokens[prefix_len - length], piece
                    ):
                        token = piece
                        break
                states.append(state)
                last_tokens.append(token)

            ids = []
            while prefix_len:
                token = last_tokens[prefix_len]
                ids.append(pack_token(token))
                prefix_len -= len(token)
            ids.reverse()
            yield b"".join(ids)

    def is_token(self, text: str) -> bool:
        """Return whether ``text`` is a vocabulary piece reachable through BPE merges."""
        return text in self._model.ids and self._history(text)[-1].first == text

    def state_after(self, text: str) -> _State:
        while text not in self._beginnings:
            text = text[1:]
        return self._state(text)

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no merge across the boundary takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        left_step = next(left_steps)
        right_step = next(right_steps)
        while True:
            boundary_score = self._model.scores.get(
                left_step.last + right_step.first, _NO_MERGE_SCORE
            )
            best_score = max(
                left_step.next_score, boundary_score, right_step.next_score
            )
            if best_score == _NO_MERGE_SCORE:
                return True
            if best_score == left_step.next_score:
                left_step = next(left_steps)
            elif best_score == boundary_score:
                return False
            else:
                right_step = next(right_steps)

    def _merge_history(self, token: str) -> list[_MergeStep]:
        symbols, steps = list(token), []
        while True:
            scores = [
                self._model.scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            steps.append(_MergeStep(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _packed_ids(self, token: str) -> bytes:
        """Return a token's packed ids, using byte fallback for out-of-vocabulary characters."""
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        token_ids = (
            [ids[token]]
            if token in ids
            else [byte_ids[byte] for byte in token.encode()]
        )
        return b"".join(token_id.to_bytes(ID_BYTES, "little") for token_id in token_ids)
