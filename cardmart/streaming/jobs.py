"""Registry of streaming jobs by name. Each takes the streaming inputs and an output folder for its tables."""

from cardmart.sources.warehouse import Warehouse
from cardmart.streaming import alerts, monitors, resends
from cardmart.streaming.warehouse import load_warehouse_stream

JOBS = {
    "warehouse": lambda stream, folder: load_warehouse_stream(
        stream, Warehouse(stream.spark, folder)
    ),
    "weekly-fraud": monitors.monitor_weekly_fraud,
    "card-state": monitors.track_cards,
    "first-copies": lambda stream, folder: resends.deduplicate_stream(
        stream.feed, folder
    ),
    "use-after-fraud": alerts.alert_on_use_after_fraud,
}
