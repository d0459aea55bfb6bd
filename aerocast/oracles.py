"""Reference SQL (DuckDB dialect) stating what some queries return, used
to test them.  Each statement reads the tables as views named after them;
the statements live beside the jobs they describe."""

from __future__ import annotations

from aerocast.plans import feed, history, live, store


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "topic_read": live.TOPIC_READ_SQL,
        "feed_filter": feed.FEED_FILTER_SQL,
        "row_count": store.ROW_COUNT_SQL,
        "daily_station_summary": store.DAILY_STATION_SUMMARY_SQL,
        "hourly_profile": store.HOURLY_PROFILE_SQL,
        "latest_timestamp": store.LATEST_TIMESTAMP_SQL,
        "series_head": store.SERIES_HEAD_SQL,
        "series_tail": store.SERIES_TAIL_SQL,
        "feature_store_scan": store.FEATURE_STORE_SCAN_SQL,
        "feature_audit": store.FEATURE_AUDIT_SQL,
        "lead_targets": store.LEAD_TARGETS_SQL,
        "drop_incomplete": store.DROP_INCOMPLETE_SQL,
        "training_frame": store.TRAINING_FRAME_SQL,
        "ordered_split": store.ORDERED_SPLIT_SQL,
        "persistence_metrics": store.PERSISTENCE_METRICS_SQL,
        "prediction_rows": store.PREDICTION_ROWS_SQL,
        "null_count": history.NULL_COUNT_SQL,
        "history_features": history.HISTORY_FEATURES_SQL,
        "history_csv_roundtrip": history.HISTORY_CSV_ROUNDTRIP_SQL,
        "last_observation": history.LAST_OBSERVATION_SQL,
        "extend_days": history.EXTEND_DAYS_SQL,
    }
