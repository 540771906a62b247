"""The analyses: sales, games participation and restaurant loyalty reports."""
