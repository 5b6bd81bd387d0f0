import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logstrata.llm import union_find
from logstrata.llm.runtime import materialize_table
from logstrata.sources.tables import summary_frame
from tests.llm.samples import brute_force_components
from tests.support import collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_union_find_matches_brute_force(edges):
    nodes, roots = union_find.union_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == brute_force_components(
        itertools.chain(*edges), edges
    )


def test_distributed_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 300)
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(-300, 300)),
        *((2**62, leaf) for leaf in range(1000, 1400)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(300)),
    ]
    components = union_find.connected_components(
        materialize_table(summary_frame(spark, edges, "id long, other long"))
    )
    expected = brute_force_components(itertools.chain(*edges), edges)
    assert collect_sorted_tuples(components.frame) == sorted(expected.items())
