"""Structured Streaming jobs that incrementally update stored tables.

Feeds can deliver arbitrarily late rows, which a watermark would drop. These jobs therefore keep their
state in tables rather than in Spark's state store, and each batch rewrites only the affected days or id
ranges. `live` provides watermarked equivalents for dashboards that favor low latency over exact results.
"""
