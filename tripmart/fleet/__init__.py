"""Fleet sizing and positioning metrics that depend on event-time order.

Events are pre-aggregated per second and sorted only within a day. Window partition size is
therefore bounded by its time span, regardless of how many trips a location or route has.
"""
