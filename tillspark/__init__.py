"""Two-channel (store and web) retail sales analytics on PySpark.

The package loads typed sales tables, derives each sale line's discount and
discounted unit price from promo and loyalty rules, checks the data against
the sales model's rules and produces sales reports, all as DataFrame
transformations that Spark plans and distributes.

Layout:
    sources/    declared schemas, typed table loading and the typed store
    functions/  column expressions: pricing rules, report shaping
    operators/  reusable DataFrame operators (current lines, as-of price
                lookup, range-based positions, skew-aware helpers)
    plans/      the jobs: pricing, reports, checks, analytics, models, export
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
