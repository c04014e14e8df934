"""Graph algorithms over distinct ``node, team`` rows, where nodes sharing a team are neighbours.

Each team is a hyperedge, and very large teams are never expanded into pairs. Every iteration is
checkpointed to shared scratch space, which keeps query plans short and limits recomputation after
an executor failure to part of one iteration.
"""
