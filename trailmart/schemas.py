"""Explicit schemas for all inputs.

Schema inference is avoided because it costs an extra scan and lets types drift between runs.
"""

WEB_LOG = "uid string, ts string, url string"
LOADED_LOG = f"{WEB_LOG}, time timestamp, domain string, p_date int"
REJECTED_LOG = f"{WEB_LOG}, status string"
WEB_HISTORY = "uid string, visits array<struct<timestamp: bigint, url: string>>"
AUDIENCE_LIST = "audience string, uids array<string>"
CLIENT = "uid string, gender string, age int"
DOMAIN_CATEGORY = "domain string, category string"
FILM_RATING = "user_id bigint, item_id bigint, rating int, ts bigint"

EVENT_FIELDS = ("uid", "event_type", "category", "item_id", "item_price", "timestamp")
SHOP_EVENT = (
    "uid string, event_type string, category string, item_id string, item_price string, "
    "timestamp bigint"
)
SHOP_VISIT = f"doc_id string, {SHOP_EVENT}"
ARCHIVED_EVENT = f"{SHOP_EVENT}, p_date int"
ROUTED_EVENT = f"{SHOP_EVENT}, date string, p_date int"
TOPIC_RECORD = (
    "topic_offset bigint, topic_partition bigint, append_time timestamp, value string"
)

TABLES = {
    "web_logs": WEB_LOG,
    "web_histories": WEB_HISTORY,
    "audience_lists": AUDIENCE_LIST,
    "client_profiles": CLIENT,
    "domain_cats": DOMAIN_CATEGORY,
    "film_ratings": FILM_RATING,
    "shop_visits": SHOP_VISIT,
    "shop_archive": ARCHIVED_EVENT,
    "shop_topic": TOPIC_RECORD,
}
