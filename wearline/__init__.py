"""Tool-condition analytics for CNC machining fleets, built on Spark DataFrames.

From per-cycle sensor readings the package cleans and deduplicates telemetry,
derives cutting-mechanics and rolling-window features, scores a health index,
labels remaining useful life and wear state, evaluates deployed forecasts,
scores and explains exported tree ensembles, trains boosted-tree models with
unit-grouped validation, and compares equipment effectiveness and cost under
time-based and condition-based maintenance.

Every operator is a ``DataFrame -> DataFrame`` function; the job functions in
``wearline.plans`` read tables from a folder and return result DataFrames.
"""

__version__ = "0.1.0"
