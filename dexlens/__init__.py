"""dexlens: Spark jobs that index decentralised-exchange activity on a chain.

The package turns a raw message feed and the answers of three remote lookups
(event decoder, token metadata, pool token roots) into fact tables (messages,
decoded events, swaps, pool syncs), two dimensions (tokens, pools) and two
snapshot marts (a token leaderboard and total value locked per pool).

Every transform is a ``DataFrame -> DataFrame`` function, so the same code
serves batch jobs and Structured Streaming micro-batches.
"""

from dexlens.config import MartParams, NATIVE

__all__ = ["MartParams", "NATIVE"]
