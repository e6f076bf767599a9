"""Incremental processing of new Bronze loads with Structured Streaming."""

from ridestack.streaming.feed import SilverAppender, bronze_change_feed, deliver_change_feed, drain

__all__ = ["SilverAppender", "bronze_change_feed", "deliver_change_feed", "drain"]
