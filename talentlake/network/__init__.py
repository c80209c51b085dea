"""Algorithms on the bipartite graph of actors and the repositories they work on.

Functions take `links`, an edge list of distinct `actor` and `repo` pairs. Iterative algorithms checkpoint each
step to shared storage, so that losing an executor costs at most the step in progress.
"""
