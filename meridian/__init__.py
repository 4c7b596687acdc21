"""meridian: batch and streaming analytics on Spark for three workloads.

* climate: per-station and per-station-year temperature statistics from raw
  daily weather-station feeds;
* link graphs: page dumps turned into link graphs and ranked with PageRank,
  as edge lists or as integer-keyed sparse matrices;
* image patches: 3-D patches oriented by flips and rotations, classified by a
  voting ensemble of random forests.

Every operator is a plain function that takes and returns Spark DataFrames.
"""

__all__ = ["session"]
