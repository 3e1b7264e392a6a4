"""crease: ball-by-ball cricket matchup analytics on Spark.

The library turns a raw ball-by-ball match feed and scraped career
statistics into:

* clean delivery, match and team-sheet tables (``crease.sources``,
  ``crease.operators.deliveries``, ``crease.operators.sheets``);
* player segments from k-means over career profiles
  (``crease.operators.clustering``);
* outcome probabilities for every batter-bowler matchup, with segment
  and matrix-factorisation fallbacks for unseen pairs
  (``crease.operators.probabilities``, ``crease.operators.resolve``,
  ``crease.operators.factors``);
* batch and streaming scorecards and model forecasts
  (``crease.operators.scorecards``, ``crease.operators.forecast``,
  ``crease.streaming``).

Every operator is a function from DataFrames to DataFrames; the jobs in
``crease.plans`` wire them to the four input tables of a folder.
"""

__version__ = "0.1.0"
