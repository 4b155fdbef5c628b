"""The automata against dictionaries of the same counts."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from comptide.llm.count_transducer import DEPTH, Transducer, add_up

COUNTS = st.lists(st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=DEPTH), st.integers(1, 3)), max_size=60)


def padded(sequences):
    return np.array([[*s, *[0] * (DEPTH - len(s))] for s in sequences], np.uint64).reshape(-1, DEPTH)


@given(COUNTS)
def test_holds_the_sums_of_all_sequences(pairs):
    want = {}
    for sequence, count in pairs:
        want[tuple(sequence)] = want.get(tuple(sequence), 0) + count
    machine = Transducer.build(*add_up(padded([s for s, _ in pairs]), np.array([c for _, c in pairs], np.int64)))
    rows, counts = machine.rows()
    assert {tuple(int(x) for x in r if x): int(c) for r, c in zip(rows, counts, strict=True)} == want
    asked = [s for s, _ in pairs] + [[1], [4, 4, 4], [9], [1, 9, 1], [2, 3, 4, 1]]
    assert machine.counts_of(padded(asked)).tolist() == [want.get(tuple(s), 0) for s in asked]


def test_equal_endings_are_stored_once():
    rows, counts = add_up(padded([(a, b, 7, 8) for a in range(1, 50) for b in range(1, 50)]), np.ones(49 * 49, np.int64))
    machine = Transducer.build(rows, counts)
    assert [len(s) for s in machine.symbols] == [49, 49, 1, 1]
