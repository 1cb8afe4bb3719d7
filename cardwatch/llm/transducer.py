"""Byte-pair encoding as a deterministic finite-state transducer that emits token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A state therefore only needs to track the possible partial tokens and the token
preceding each, so there are finitely many states. A transition emits the change in the text's token count. This delta
is zero or negative when the new character merges with earlier tokens.
"""

from itertools import pairwise

import numpy as np

from cardwatch.session import pickle_module_by_value

# A possible partial token: the preceding token, the prefix read so far, and the token count at its start minus the
# current count.
Hypothesis = tuple[str, str, int]
State = tuple[Hypothesis, ...]

START_STATE: State = (("", "", 0),)
# Symbols below this value represent characters that never merge. Each such symbol's value is its token count.
FIRST_MERGING = 5
TEXT_SEPARATOR = 0
TRANSITION_SLOTS = 1 << 21
REMEMBERED_STATES = 400_000


class Transducer:
    """A transducer compiled lazily from a vocabulary that maps each piece to its score.

    The full automaton has a state for most pairs of tokens. Like a lazy DFA regex engine, this one compiles each
    transition on first use, caches it in a fixed-size table, and clears the cache when it holds too many states.
    """

    def __init__(self, scores: dict[str, float], chunk: int = 128):
        self._scores = scores
        self._longest = max(map(len, scores))
        self.chunk = chunk
        self._unfinished = {
            piece[:end]: piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._inner_pairs = {a + b for piece in scores for a, b in pairwise(piece)}
        self._characters = [""] * FIRST_MERGING + sorted(
            set("".join(self._inner_pairs))
        )

        # An out-of-vocabulary character falls back to one token per UTF-8 byte.
        self.symbol_of = np.digitize(
            np.arange(0x110000), [0, 0x80, 0x800, 0x10000]
        ).astype(np.int32)
        self.symbol_of[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        for symbol, char in enumerate(self._characters[FIRST_MERGING:], FIRST_MERGING):
            self.symbol_of[ord(char)] = symbol
        self._joinable = np.zeros((len(self._characters),) * 2, bool)
        for a, b in self._inner_pairs:
            self._joinable[self.symbol_of[ord(a)], self.symbol_of[ord(b)]] = True
        self._forget()

    def scan(
        self, symbols: np.ndarray, entry_state: State = START_STATE
    ) -> tuple[np.ndarray, State]:
        """Return each symbol's count delta and the final state, which is valid only if the symbols fill whole chunks.

        All chunks run speculatively in parallel from every possible entry state, giving an entry-to-exit state map per
        chunk. A prefix scan composes the maps by pointer doubling to select each chunk's actual run.
        """
        if len(self._states) > REMEMBERED_STATES:
            self._forget()
        chunks = np.pad(
            symbols, (0, -len(symbols) % self.chunk), constant_values=TEXT_SEPARATOR
        ).reshape(-1, self.chunk)
        runs, exit_states, deltas = self._state_maps(chunks, self._number(entry_state))

        order = np.argsort(runs)
        successors = order[
            np.searchsorted(runs[order], _next_runs(runs, exit_states)).clip(
                max=len(runs) - 1
            )
        ]
        path = np.zeros(1, np.int64)
        while len(path) < len(chunks):
            path = np.concatenate([path, successors[path]])
            successors = successors[successors]
        path = path[: len(chunks)]
        return deltas[path].ravel()[: len(symbols)], self._states[exit_states[path[-1]]]

    def _state_maps(
        self, chunks: np.ndarray, entry_state_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run chunks until every exit state has a run in the next chunk. Run keys are `chunk << 32 | entry_state`."""
        pending = np.concatenate([[entry_state_id], self._likely_runs(chunks)])
        results = []
        while len(pending):
            results.append(
                (pending, *self._run(chunks[pending >> 32], pending & 0xFFFFFFFF))
            )
            runs, exit_states, deltas = (
                np.concatenate(parts) for parts in zip(*results)
            )
            pending = np.setdiff1d(_next_runs(runs, exit_states), runs)
            pending = pending[pending >> 32 < len(chunks)]
        return runs, exit_states, deltas

    def _likely_runs(self, chunks: np.ndarray) -> np.ndarray:
        """Predict entry states from the previous chunk's tail. An unmergeable pair there leaves only one candidate."""
        tails = chunks[:-1, -2 * self._longest :]
        ambiguous_rows = np.flatnonzero(
            self._joinable[tails[:, :-1], tails[:, 1:]].all(axis=1)
        )
        trials = [(np.arange(len(tails)), 0)]
        if len(ambiguous_rows):
            trials += [(ambiguous_rows, skip) for skip in range(1, self._longest)]
        runs = [
            _next_runs(
                rows << 32, self._run(tails[rows, skip:], np.zeros_like(rows))[0]
            )
            for rows, skip in trials
        ]
        return np.unique(np.concatenate(runs))

    def _run(
        self, sequences: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = np.empty(sequences.shape[::-1], np.int8)
        for step, symbols in enumerate(np.ascontiguousarray(sequences.T)):
            keys = states * len(self._characters) + symbols
            transitions = self._transitions.take(keys & (TRANSITION_SLOTS - 1), axis=0)
            if len(cache_misses := np.flatnonzero(transitions[:, 0] != keys)):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.array(
                    [(key, self._compile(key)) for key in new_keys.tolist()]
                )
                self._transitions[new_keys & (TRANSITION_SLOTS - 1)] = compiled
                transitions[cache_misses] = compiled[inverse]
            states, deltas[step] = transitions[:, 1] >> 8, transitions[:, 1].astype(
                np.int8
            )
        return states, deltas.T

    def _compile(self, key: int) -> int:
        """Return a transition's target state ID, packed with its count delta in the lowest byte."""
        state_id, symbol = divmod(key, len(self._characters))
        if symbol < FIRST_MERGING:
            return symbol
        char = self._characters[symbol]
        *active, (last_token, _, _) = self._states[state_id]
        hypotheses = [
            (prev_token, prefix + char, offset) for prev_token, prefix, offset in active
        ]
        hypotheses.append(
            (last_token if last_token[-1:] + char in self._inner_pairs else "", char, 0)
        )
        _, token, token_offset = next(
            hyp for hyp in hypotheses if self._may_follow(hyp[0], hyp[1])
        )
        delta = token_offset + 1
        next_active = [
            (prev_token, self._unfinished[prefix], offset - delta)
            for prev_token, prefix, offset in hypotheses
            if prefix in self._unfinished
        ]
        return self._number((*next_active, (token, "", 0))) << 8 | delta & 0xFF

    def _may_follow(self, before: str, token: str) -> bool:
        if token not in self._scores:
            return False
        text = before + token
        if text not in self._last_lengths:
            self._last_lengths[text] = len(self._merge(text)[-1])
        return self._last_lengths[text] == len(token)

    def _merge(self, text: str) -> list[str]:
        """Encode a short string with naive BPE: repeatedly merge the highest-scoring adjacent pair, leftmost first."""
        parts, scores = list(text), self._scores
        while pairs := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            pos = min(pairs)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _number(self, state: State) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            state = tuple([self._guesses.setdefault(hyp, hyp) for hyp in state])
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._states, self._numbers = [START_STATE], {START_STATE: 0}
        self._guesses: dict[Hypothesis, Hypothesis] = {}
        self._last_lengths: dict[str, int] = {}
        self._transitions = np.full((TRANSITION_SLOTS, 2), -1, np.int64)


def _next_runs(runs: np.ndarray, exit_states: np.ndarray) -> np.ndarray:
    return ((runs >> 32) + 1) << 32 | exit_states


pickle_module_by_value(__name__)
