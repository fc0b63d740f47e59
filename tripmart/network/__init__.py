"""Graph algorithms on the network of locations connected by trips.

Trips are read once and aggregated by route; all later steps operate on routes. Iterative algorithms
checkpoint to shared storage, so query plans stay short and a lost executor costs only a few steps.
"""
