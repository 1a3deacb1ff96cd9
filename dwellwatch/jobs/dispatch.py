"""Deliver firings of subscribed rules to an outbox exactly once."""

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import utc_date
from dwellwatch.jobs.queues import fired_rows, offer_events, queue_table
from dwellwatch.operators.events import CONSUMER_KEYS, fan_out_events, envelopes
from dwellwatch.sources.warehouse import Warehouse

# Rule names are arbitrary text, so the partition name combines a sanitized prefix with a hash of the full name.
_RULE_PARTITION_EXPR = "concat(left(regexp_replace(rule_name, '[^A-Za-z0-9]', '_'), 40), '-', hex(xxhash64(rule_name)))"

# Message envelopes, partitioned by date and rule.
OUTBOX = queue_table(
    "outbox",
    f"concat({utc_date('fired_at')}, '-', {_RULE_PARTITION_EXPR})",
    "payload STRING",
    "envelope STRING",
)


def dispatch(
    warehouse: Warehouse, events_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Match new and pending events against the rules, add their firings to the outbox, and return the outbox.

    Each event is enqueued only once, so `events_df` may overlap earlier input. Deliveries are never retracted.
    """
    outbox = warehouse.table(OUTBOX)
    offer_events(
        outbox, fan_out_events(events_df, rules_df), rules_df, envelopes, revise=False
    )
    return fired_rows(outbox.read()).selectExpr(
        *CONSUMER_KEYS, "match_no AS firing_no", "fired_at", "envelope"
    )
