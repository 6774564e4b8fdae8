"""Structured Streaming jobs: the daily price table, the forecast table and
the market movers kept current as raw rows arrive."""
