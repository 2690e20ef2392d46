"""Size thresholds for choosing between equivalent execution strategies.

These do not affect results: exceeding a threshold switches to another exact method. They are read
at call time, so an application can override them before starting its jobs.
"""

# A staged table is broadcast only when its measured in-memory size is below this threshold.
BROADCAST_BYTES = 64 * 2**20

# A basket with more distinct items than this is stored as one row per item, never as an array.
WIDE_BASKET_ITEMS = 1024

# An item in more frequent pairs than this is mined on the baskets containing it, not as one row.
BRANCH_ITEMS = 4096

# Pairs within a group are built in square tiles of about this side length, one join key per tile.
TILE_SIDE = 512

# Number of buckets in a hash-partitioned table, fixed when the table is created. Increase it for
# large tables so that each bucket holds a few gigabytes.
TABLE_BUCKETS = 8

# Initial number of items paired per basket in the identifying-set search. Later blocks are larger.
FIRST_PAIR_BLOCK = 64

# A graph node with more edges than this is split into blocks that are joined separately.
HUB_BLOCK_EDGES = 100_000

# The miner finishes in a single aggregation once enumerating all remaining subsets costs at most
# this many rows, or at most this multiple of the cost of the next level.
FINISH_ROWS = 2_000_000
FINISH_LEVEL_MULTIPLE = 4

# Maximum tail length for subset enumeration. A longer tail would explode into too many rows.
FINISH_TAIL_ITEMS = 18
