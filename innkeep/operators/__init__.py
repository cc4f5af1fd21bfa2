"""DataFrame operators over the hotel tables, grouped by business area."""
