"""Graph peeling: propagate cascading node removals within one small subgraph."""

import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def doomed_nodes(piece: pa.Table) -> pa.Table:
    """Return each ``node`` that loses more than ``spare`` of its ``neighbors``, counting only local removals."""
    nodes = piece["node"].to_pylist()
    slack, neighbors = (
        dict(zip(nodes, piece[name].to_pylist(), strict=True))
        for name in ("spare", "neighbors")
    )
    stack = [node for node in nodes if slack[node] < 0]
    removed = []
    while stack:
        removed.append(stack.pop())
        for neighbor in neighbors[removed[-1]]:
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                stack.append(neighbor)
    return pa.table({"node": pa.array(removed, pa.int64())})
