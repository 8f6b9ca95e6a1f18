"""Replay all clinic posts in strict ``seq`` order, so that each post sees the effects of earlier ones.

The result is equivalent to serial execution, but order only matters among posts that can affect
the same rows. This allows the work to run in four distributed stages:

``requests``  parses posts into typed requests, rejects malformed ones and reserves ids for inserts;
``lanes``     partitions the remaining requests into independent groups (lanes);
``referee``   accepts or rejects the requests of each lane in order, using only keys and timestamps;
``effects``   merges the accepted requests into the tables with joins.
"""
