"""The friend graph and its algorithms, implemented as joins and aggregations."""
