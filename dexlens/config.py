"""Shared parameters of the marts.

``NATIVE`` is the coin that every price and volume is expressed in; it has
``native_decimals`` digits in its smallest unit.  The remaining defaults are
the leaderboard rules: a 24-hour window, prices from the three most recent
direct trades per direction, a significance threshold for prices used to
value indirect trades, and the listing filter on volume and rank.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Address of the native coin of the indexed chain.
NATIVE = "0:7a523bf73c6687f8fe84743cd66bbbfa95e9316fb9bcbace9e78979a42919e32"

# Snapshot cadence of the scheduled refresh, in seconds.
REFRESH_PERIOD = 1200


@dataclass(frozen=True)
class MartParams:
    native: str = NATIVE
    native_decimals: int = 9
    lookback: int = 86400
    last_n: int = 3
    significant_volume: int = 100
    min_volume: int = 10
    rank_cutoff: int = 100
    platform: str = "default"

    def with_(self, **changes) -> "MartParams":
        return replace(self, **changes)
