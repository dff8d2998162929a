"""Learn a probabilistic automaton from example strings using ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from hazeline.llm.batches import prefix_sums
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
OTHER, END = len(ALPHABET), len(ALPHABET) + 1
_SYMBOL_TABLE = bytes(
    ALPHABET.index(chr(code)) if chr(code) in ALPHABET else OTHER for code in range(256)
)
_CHUNK_SIZE = 256


class Automaton(NamedTuple):
    """Transition and cost (in bits) tables, indexed by state and symbol. The initial state is 0."""

    successors: np.ndarray
    costs: np.ndarray


def costs_in_bits(automata: Sequence[Automaton], strings: Sequence[str]) -> np.ndarray:
    """Return the negative log2 probability that each automaton (row) assigns to each string (column).

    Long strings are split into chunks that are scored in a vectorized pass, each from a speculative start state.
    A chunk is rescored until its start state matches the previous chunk's end state, so the result is exact.
    """
    offsets = prefix_sums([len(model.costs) for model in automata])[:-1]
    successors = np.vstack(
        [
            model.successors + offset
            for model, offset in zip(automata, offsets, strict=True)
        ]
    ).ravel()
    costs = np.vstack([model.costs for model in automata]).ravel()

    splits = [
        (seq, start)
        for seq in map(_encode_symbols, strings)
        for start in range(0, len(seq), _CHUNK_SIZE)
    ]
    chunks = [seq[start : start + _CHUNK_SIZE] for seq, start in splits]
    is_first_chunk = np.array([start == 0 for _, start in splits])
    lengths = np.array(list(map(len, chunks)))
    width = int(lengths.max())
    padded = np.frombuffer(
        b"".join(chunk.ljust(width, b"\0") for chunk in chunks), np.uint8
    ).reshape(-1, width)

    start_states, end_states = np.tile(offsets[:, None], (2, 1, len(chunks)))
    chunk_costs = np.zeros(start_states.shape)
    pending = np.arange(len(chunks))
    while len(pending):
        states = start_states[:, pending]
        running_costs = 0.0
        ends = lengths[pending]
        for position, symbols in enumerate(padded[pending].T):
            transitions = states * (END + 1) + symbols
            states = successors[transitions]
            running_costs = running_costs + costs[transitions] * (position < ends)
        end_states[:, pending], chunk_costs[:, pending] = states, running_costs
        new_start_states = np.where(
            is_first_chunk, start_states, np.roll(end_states, 1, axis=1)
        )
        start_states, pending = new_start_states, np.flatnonzero(
            (new_start_states != start_states).any(axis=0)
        )
    return np.add.reduceat(chunk_costs, np.flatnonzero(is_first_chunk), axis=1)


class _State:
    """An automaton state with its symbol counts and outgoing transitions."""

    def __init__(self):
        self.settled = False
        self.visits = 0
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    The most visited frontier state is processed first. It is merged into the compatible settled (red) state with the
    highest likelihood, or promoted to settled if there is none. A fixed prefix therefore remains a chain of states,
    while a random sequence collapses into a loop.
    """
    settled = [_build_prefix_tree(examples)]
    settled[0].settled = True
    while frontier := [
        (parent, *edge)
        for parent in settled
        for edge in parent.children.items()
        if not edge[1].settled
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        candidates = sorted(
            settled, key=lambda other: _negative_log_likelihood(other, state)
        )
        if merge_target := next(
            (
                other
                for other in candidates
                if _are_compatible(other, state, significance)
            ),
            None,
        ):
            parent.children[symbol] = merge_target
            _merge_subtree(merge_target, state)
        else:
            state.settled = True
            settled.append(state)
    return _build_automaton(settled)


def _encode_symbols(text: str) -> bytes:
    return text.encode("ascii", "replace").translate(_SYMBOL_TABLE) + bytes([END])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in _encode_symbols(example):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _negative_log_likelihood(model: _State, state: _State) -> float:
    """Return the negative log-likelihood of the symbols seen in ``state`` under the frequencies of ``model``."""
    return -sum(
        n * math.log((model.counts[symbol] + 0.01) / model.visits)
        for symbol, n in state.counts.items()
    )


def _are_compatible(left: _State, right: _State, significance: float) -> bool:
    """Apply Hoeffding's test to each symbol frequency in both states and, recursively, their matching successors."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(left, right)]
    while pairs:
        left, right = pairs.pop()
        bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            symbols = left.counts.keys() | right.counts.keys()
            if any(
                abs(left.counts[s] / left.visits - right.counts[s] / right.visits)
                > bound
                for s in symbols
            ):
                return False
            pairs += [
                (left.children[s], child)
                for s, child in right.children.items()
                if s in left.children
            ]
    return True


def _merge_subtree(target: _State, source: _State) -> None:
    """Merge the subtree rooted at ``source`` into ``target``, summing counts along matching transitions."""
    pairs = [(target, source)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        for symbol, n in source.counts.items():
            target.counts[symbol] += n
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _build_automaton(states: Sequence[_State]) -> Automaton:
    """Build the transition and cost tables, with Witten-Bell smoothing towards the global symbol frequencies.

    Unseen symbols transition to the most visited state.
    """
    counts = np.array(
        [[state.counts[symbol] for symbol in range(END + 1)] for state in states], float
    )
    global_probs = (counts.sum(axis=0) + 0.01) / (counts.sum() + 0.01 * counts.shape[1])
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True).clip(1)
    probabilities = (counts + n_distinct * global_probs) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    successors = np.full(counts.shape, counts.sum(axis=1).argmax())
    for state_id, state in enumerate(states):
        successors[state_id, list(state.children)] = list(
            map(states.index, state.children.values())
        )
    return Automaton(successors, -np.log2(probabilities))
