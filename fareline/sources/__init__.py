"""Readers for the raw feeds and writers for job outputs."""

from fareline.sources.feeds import (
    FEED_SCHEMAS,
    FEEDS,
    SERVICES,
    TRIP_COLUMNS,
    read_feed,
    read_poi_classes,
    read_pois,
    read_requests,
    read_table,
    read_weather_raw,
    read_zones,
    table_path,
)
