import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from comptide.llm.suffix_order import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.sampled_from([8, 64, 1 << 20]))
def test_order_equals_sorted_suffixes(signs, limit):
    """Also with queues so short that nearly all of them go to disk."""
    def hashes(starts, ends):
        return np.array([hash(tuple(signs[a:b])) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])

    order = suffix_order(np.array(signs), hashes, len(signs), limit)
    assert order.tolist() == sorted(range(len(signs)), key=lambda i: signs[i:])
