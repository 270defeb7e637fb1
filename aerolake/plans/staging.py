"""From landed payloads to staged long rows, with every intermediate exposed.

:class:`FeedStaging` composes the feed operators over three inputs: the landed
payloads, the configured sources and the catalog responses. Each property is
one step; later steps reuse earlier ones, so a job asking for several outputs
builds one plan.

Parsed elements are clustered by payload once; every per-payload window
reuses that clustering, and every output of a job derives from the same
exchange, so payloads are parsed once per job. The natural-key
de-duplication shuffles once more, by key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators import feed_rows as fr
from aerolake.operators.joins import broadcast_if_small
from aerolake.sources.catalogs import read_indicator_catalog, read_station_catalog
from aerolake.sources.feed import explode_elements, parse_payloads

STAGED_COLUMNS = ["payload_id", "batch_seq", "ordinal", "source_key", "source_type", "station_id",
                  "observed_at", "local_hour_occurrence", "indicator_id", "indicator_code",
                  "indicator_name", "raw_value", "value_numeric", "source_row_hash"]

# What a winner carries besides its key, precedence and row hash.
WINNER_COLUMNS = ["indicator_name", "value_numeric", "payload_id", "source_key", "batch_id"]

SOURCE_COLUMNS = ["source_key", "source_type", "station_id", "api_type", "max_window_days",
                  "request_padding_days"]

# Rejection reasons in the order they are checked.
REJECTION_REASONS = ["unconfigured_source", "missing", "invalid_json", "not_list",
                     "invalid_rows", "unknown_indicator"]


class FeedStaging:
    """Staging of landed payloads against configured sources and catalogs."""

    def __init__(self, payloads: DataFrame, source_config: DataFrame, catalog: DataFrame):
        self.payloads = payloads
        self.source_config = source_config
        self.catalog = catalog

    @cached_property
    def sources(self) -> DataFrame:
        return broadcast_if_small(self.source_config.select(*SOURCE_COLUMNS))

    @cached_property
    def indicator_catalog(self) -> DataFrame:
        return read_indicator_catalog(self.catalog)

    @cached_property
    def station_catalog(self) -> DataFrame:
        return read_station_catalog(self.catalog)

    @cached_property
    def with_source(self) -> DataFrame:
        """Every payload with its source's attributes (null when unconfigured)."""
        src = self.sources.withColumn("configured", F.lit(True))
        joined = self.payloads.join(src, "source_key", "left")
        return joined.withColumn("configured", F.coalesce("configured", F.lit(False)))

    @cached_property
    def parsed(self) -> DataFrame:
        """Configured payloads with their parse status.

        Payload rows are few and large, so they are spread first: parsing is
        not confined to a handful of tasks.
        """
        configured = self.with_source.filter(F.col("configured"))
        return parse_payloads(fr.spread_payloads(configured))

    @cached_property
    def all_elements(self) -> DataFrame:
        """Elements of configured payloads, clustered by payload; a payload that
        is missing or not a JSON list keeps one row with ``ordinal`` null.

        Every later step derives from this one exchange, so within a job the
        payloads are parsed once and the shuffle output is reused by all
        branches; the per-payload windows need no further shuffle.
        """
        return fr.cluster_by_payload(explode_elements(self.parsed.drop("payload")))

    @cached_property
    def elements(self) -> DataFrame:
        """Elements of configured payloads that parse as a JSON list."""
        return self.all_elements.filter(F.col("ordinal").isNotNull())

    @cached_property
    def checked(self) -> DataFrame:
        """Every element validated and looked up, plus one row per unparsable payload."""
        return fr.lookup_indicators(fr.validate(self.all_elements), self.indicator_catalog)

    @cached_property
    def validated(self) -> DataFrame:
        return self.checked.filter(F.col("ordinal").isNotNull())

    @cached_property
    def looked_up(self) -> DataFrame:
        return self.validated

    def store(self, keep: Callable[[DataFrame], DataFrame]) -> "FeedStaging":
        """Store the checked elements once, for jobs that derive several outputs
        from one staging. ``keep`` writes a frame and reads it back."""
        self.checked = keep(self.checked)
        return self

    @cached_property
    def accepted_elements(self) -> DataFrame:
        """Elements of payloads that load: no invalid element and no unknown id."""
        ok = self.looked_up.filter((F.col("error_count") == 0) & (F.col("unknown_count") == 0))
        return fr.trim_label(ok)

    @cached_property
    def staged(self) -> DataFrame:
        kept = self.accepted_elements.filter(F.col("trim_label") == "kept")
        numbered = fr.with_row_hash(fr.number_occurrences(kept))
        return numbered.withColumn("indicator_id", F.col("indicator_int").cast("int"))

    def staged_rows(self) -> DataFrame:
        return self.staged.select(*STAGED_COLUMNS)

    @cached_property
    def last_records(self) -> DataFrame:
        """The winners with their raw value, from which the far longer row hash follows."""
        return fr.last_wins(self.staged, ["raw_value", *WINNER_COLUMNS])

    def winners(self) -> DataFrame:
        """Last staged record per natural key, by (batch_seq, fetch_start, ordinal)."""
        name, value, *others = WINNER_COLUMNS
        return fr.with_row_hash(self.last_records).select(
            *fr.NATURAL_KEY, name, value, "source_row_hash", *others, *fr.PRECEDENCE, "displaced")

    def store_winners(self, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store the winners once, for jobs that load them and report on them."""
        self.last_records = keep(self.last_records)
        return self.winners()

    @cached_property
    def payload_checks(self) -> DataFrame:
        """Per parsed payload: parse status, failing and unknown-id element counts
        and the first failing positions. Grouped on the payload clustering, so
        it adds no shuffle."""
        return fr.payload_failures(self.checked)

    @cached_property
    def rejections(self) -> DataFrame:
        """Every payload that does not load, with its reason and first failures."""
        base = self.with_source.select("payload_id", "source_key", "http_status", "configured",
                                       "batch_id")
        out = base.join(self.payload_checks, "payload_id", "left")
        reason = (F.when(~F.col("configured"), "unconfigured_source")
                  .when(F.col("parse_error").isNotNull(), F.col("parse_error"))
                  .when(F.col("n_invalid") > 0, "invalid_rows")
                  .when(F.col("n_unknown") > 0, "unknown_indicator"))
        empty = F.array().cast("array<int>")
        out = out.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        invalid = F.col("reason") == "invalid_rows"
        unknown = F.col("reason") == "unknown_indicator"
        return out.select(
            "payload_id", "source_key", "http_status", "reason",
            F.when(invalid, F.col("n_invalid")).when(unknown, F.col("n_unknown"))
            .otherwise(F.lit(0)).cast("long").alias("error_count"),
            F.when(invalid, F.col("first_invalid.ordinal")).when(unknown, F.col("first_unknown"))
            .otherwise(empty).alias("first_error_ordinals"),
            F.when(invalid, F.col("first_invalid")).alias("first_errors"), "batch_id")
