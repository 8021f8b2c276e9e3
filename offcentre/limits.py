"""Size thresholds for choosing between a cheap plan and one that scales to any input size.

No threshold drops or samples rows: above it, an operator falls back to another exact strategy. The values
are read at call time, so an application can override them to suit its executors.
"""

# Maximum measured table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = 32 * 1024 * 1024

# A group with more rows than this is considered hot, and its work is distributed across many tasks.
TASK_ROWS = 100_000

# Maximum number of hot keys that bypass the shuffle in a shuffle join.
HOT_KEYS = 10_000

# Maximum number of hot groups trained concurrently; the rest are trained in later batches.
GROUPS_PER_TURN = 256

# With more than GROUPS_PER_TURN hot groups, each group with up to this many coordinates is trained in its own task.
TASK_VALUES = 16_000_000

# Target bytes of cached points per task in a training pass, to amortise task startup overhead.
PASS_TASK_BYTES = 128 * 1024 * 1024

# Maximum number of partial results collected directly from tasks; above this, they are merged on the cluster first.
FETCHED_PARTIALS = 4096

# Maximum number of centroid coordinates sent to tasks; above this, clusters are searched with a join.
HANDED_VALUES = 1_000_000

# Maximum number of cells in a cluster summary. An estimate that needs more fails rather than losing accuracy.
SUMMARY_CELLS = 16_384

# Maximum number of clusters scanned linearly for a row's silhouette; above this, a tree search is used.
SCANNED_CLUSTERS = 256

# Maximum number of model coordinates inlined into SQL expressions. Larger models are applied with
# NumPy, because their generated Java code could exceed the JVM's compilation limits.
INLINE_VALUES = 80

# Rows per side in one nearest-neighbour search task, and the maximum number of cells in the search index.
SEARCH_TILE_ROWS = 250_000
SEARCH_CELLS = 16_384
