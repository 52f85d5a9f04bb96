"""Structured Streaming jobs over the two sale-line feeds.

Line rows arrive as parquet files in two landing folders (store lines and
web lines); every job reads them with ``readStream`` and a declared schema,
checkpoints its progress, and can be stopped and restarted without losing or
repeating rows.  Header, shopper, product and price tables are read as
tables, fresh in every micro-batch, so rows that arrive before their header
are priced again once the header has landed.
"""
