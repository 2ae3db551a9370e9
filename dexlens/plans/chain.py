"""The chain tables derived from the raw inputs, each built once per plan.

``Chain`` follows the indexer and the decoder: feed -> checked records ->
messages (first arrival per id) -> decode requests -> answers -> events ->
swaps and syncs -> tokens and pools.  Every attribute is a lazily built
DataFrame that is reused by everything downstream, so a mart that reads
swaps several times plans one scan and one set of exchanges for them.

``created_until`` restricts the state to messages created at or before an
instant (null ``created_at`` excluded), the state a past refresh would see;
``created_after`` drops older messages for jobs that only read a window.

With ``materialize`` the senders, swaps and syncs are stored in the session's
shared folder when first used: jobs that read them in many branches then scan
those narrow rows instead of re-parsing the feed per branch.  Payloads and
answer bodies are never stored again.

Spark takes rows parsed from JSON for much smaller than they are.  Stored files
have a known size, and joins with the senders are merged by id, so that no
driver has to hold all messages for a broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens import schemas
from dexlens.config import MartParams
from dexlens.operators import decode as D
from dexlens.operators import ingest as I
from dexlens.operators import liquidity as L
from dexlens.operators import pools as P
from dexlens.operators import tokens as K
from dexlens.sources.raw import RawTables
from dexlens.sources.store import stored_rows


class Chain:
    def __init__(
        self,
        raw: RawTables,
        params: MartParams = MartParams(),
        created_after: int | None = None,
        created_until: int | None = None,
        materialize: bool = False,
    ):
        self.raw = raw
        self.params = params
        self.materialize = materialize
        self.created_after = created_after
        self.created_until = created_until

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        return stored_rows(df, "chain")

    # -- indexer -------------------------------------------------------------
    @cached_property
    def checked_feed(self) -> DataFrame:
        return I.check_feed(self.raw.feed_records)

    @cached_property
    def normalized(self) -> DataFrame:
        return I.normalized_from_checked(self.checked_feed)

    @cached_property
    def first_arrivals(self) -> DataFrame:
        """Winning record per id, with its feed_offset and arrived_at."""
        first = I.first_arrivals(self.normalized)
        if self.created_after is not None:
            first = first.where(F.col("created_at") > F.lit(self.created_after))
        if self.created_until is not None:
            first = first.where(F.col("created_at") <= F.lit(self.created_until))
        return first

    @cached_property
    def messages(self) -> DataFrame:
        return self.first_arrivals.select(*I.MESSAGE_COLUMNS, F.current_timestamp().alias("inserted_at"))

    @cached_property
    def feed_rejects(self) -> DataFrame:
        return I.feed_rejects_from_checked(self.checked_feed)

    @cached_property
    def senders(self) -> DataFrame:
        """Who sent each external message, and when: all that swaps and syncs need of it."""
        external = self.first_arrivals.where(F.col("type") == "ExtOut")
        return self._keep(external.select("id", "src", "created_at", "created_lt", "arrived_at"))

    @property
    def merged_senders(self) -> DataFrame:
        """The senders for a join by id, which is never a broadcast: there is one for every message."""
        return self.senders.hint("merge")

    # -- decoder -------------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return self.senders.select("id", "created_at")

    @cached_property
    def attached(self) -> DataFrame:
        return D.attach_decodes(self.requests, self.raw.decode_results)

    @cached_property
    def classified(self) -> DataFrame:
        return D.classify_decodes(self.attached)

    @cached_property
    def events(self) -> DataFrame:
        """Usable events, with the parsed body still attached."""
        return D.decoded_events(self.classified)

    @cached_property
    def swaps(self) -> DataFrame:
        return self._keep(D.exchange_events(self.events))

    @cached_property
    def syncs(self) -> DataFrame:
        return self._keep(D.sync_events(self.events))

    @cached_property
    def rejected(self) -> DataFrame:
        """Quarantine rows of every stage."""
        return (
            self.feed_rejects.unionByName(D.decode_rejects(self.classified))
            .unionByName(D.exchange_rejects(self.events))
            .unionByName(D.sync_rejects(self.events))
        )

    # -- dimensions ----------------------------------------------------------
    @cached_property
    def tokens(self) -> DataFrame:
        return K.enrich_tokens(self.swaps, self.raw.token_metadata)

    @cached_property
    def pool_syncs(self) -> DataFrame:
        return P.sync_pools(self.syncs, self.merged_senders)

    @cached_property
    def roots(self) -> DataFrame:
        return P.pool_roots(self.raw.pool_root_results)

    @cached_property
    def latest_syncs(self) -> DataFrame:
        return P.latest_sync(self.pool_syncs)

    @cached_property
    def pairs(self) -> DataFrame:
        return P.register_pools(self.latest_syncs, self.roots)

    @cached_property
    def swaps_with_pool(self) -> DataFrame:
        """Swaps with the pool that emitted them, its logical time and the winning record's arrival."""
        senders = self.merged_senders.select("id", F.col("src").alias("pool"), "created_lt", "arrived_at")
        return self.swaps.join(senders, "id")

    @cached_property
    def liquidity_with_pool(self) -> DataFrame:
        """Deposits and withdrawals with the pool that emitted them and its logical time."""
        moved = L.liquidity_events(self.events)
        return self._keep(moved.join(self.merged_senders.select("id", F.col("src").alias("pool"), "created_lt"), "id"))


class StoredChain(Chain):
    """The chain tables read back from what the indexer and decoder stored.

    This is how a scheduled refresh runs at scale: it reads the stored fact
    tables, pruned to the days of its window, instead of re-parsing the raw
    feed.  Lookups (token roots) still come from ``raw``.
    """

    def __init__(
        self,
        store,
        raw: RawTables,
        params: MartParams = MartParams(),
        created_after: int | None = None,
        created_until: int | None = None,
    ):
        super().__init__(raw, params, created_after, created_until)
        self.store = store

    def _stored(self, name, schema):
        return self.store.read_window(name, schema, self.created_after, self.created_until)

    @cached_property
    def senders(self) -> DataFrame:
        return self._stored("messages", schemas.MESSAGES).select("id", "src", "created_at", "created_lt")

    @cached_property
    def swaps(self) -> DataFrame:
        return self._stored("exchange_event", schemas.EXCHANGE_EVENT)

    @cached_property
    def syncs(self) -> DataFrame:
        return self._stored("sync_event", schemas.SYNC_EVENT)

    @cached_property
    def tokens(self) -> DataFrame:
        stored = self.store.read("tokens_info", schemas.TOKENS_INFO)
        traded = K.swap_tokens(self.swaps).select(F.col("token").alias("id")).distinct()
        return stored.join(traded, "id", "left_semi")


class CurrentChain(StoredChain):
    """The stored tables as they stand now, with the pool table that the pool tracker keeps.

    Reads only the syncs that the pools point at, and neither messages nor past swaps.
    """

    @staticmethod
    def holds_at(store, as_of: int) -> bool:
        """Whether the stored state is that of ``as_of``: pools are tracked and all stored syncs and swaps are older."""
        facts = {"sync_event": schemas.SYNC_EVENT, "exchange_event": schemas.EXCHANGE_EVENT}
        return store.exists("dex_pair") and not any(store.has_rows_outside(*fact, as_of) for fact in facts.items())

    @cached_property
    def pairs(self) -> DataFrame:
        return self.store.latest_version("dex_pair", schemas.DEX_PAIR)

    @cached_property
    def pool_syncs(self) -> DataFrame:
        return self.syncs.join(self.pairs.select(F.col("sync_id").alias("id")), "id", "left_semi")

    @cached_property
    def tokens(self) -> DataFrame:
        return self.store.read("tokens_info", schemas.TOKENS_INFO)
